-- Wine shop sale lines of premium 750 ml wine with their categories.
SELECT f.lob_id, f.member_id, f.transaction_code, f.item_id, f.transline_amount, f.date_id,
       i.major_cat_desc, i.minor_cat_desc
FROM fact_transline f JOIN dim_item i ON i.item_id = f.item_id
WHERE f.lob_id = 2 AND f.record_type = 1 AND upper(i.major_cat_desc) LIKE '%WINE%' AND upper(i.minor_cat_desc) LIKE '%PRE 750%'
