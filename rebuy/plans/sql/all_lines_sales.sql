-- Retail and pharmacy sales from fiscal year 2022, identical lines merged.
WITH numbers AS (
    SELECT member_id,
           CASE WHEN regexp_full_match(trim(membership_num), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(membership_num) AS BIGINT) END AS num
    FROM dim_member_hist
),
lines AS (
    SELECT lob_id, store_id, member_id, transaction_code, posdept_id, item_id, record_type,
           transline_amount AS amount, date_id
    FROM fact_transline WHERE record_type = 1
    UNION
    SELECT 6, store_id, member_id, transaction_code, -1, -1, 1, sale_amt, date_id
    FROM fact_ph_transline
)
SELECT n.num AS member_id, d.date AS trs_date, l.amount AS sales
FROM lines l
JOIN dim_date d ON d.date_id = l.date_id
JOIN numbers n ON n.member_id = l.member_id
WHERE d.finyear >= 2022 AND n.num NOT IN (43, 76)
