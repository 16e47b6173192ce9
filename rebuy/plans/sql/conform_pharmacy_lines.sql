-- Pharmacy lines in the retail line shape.
SELECT 6 AS lob_id, store_id, member_id, transaction_code, -1 AS posdept_id, CAST(-1 AS BIGINT) AS item_id,
       1 AS record_type, sale_amt AS transline_amount, date_id
FROM fact_ph_transline
