-- Receipt lines that cannot feed the repurchase jobs, with the first reason.
WITH numbers AS (
    SELECT member_id,
           CASE WHEN regexp_full_match(trim(membership_num), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(membership_num) AS BIGINT) END AS num
    FROM dim_member_hist
)
SELECT transaction_code, member_id, date_id, reason FROM (
    SELECT f.transaction_code, f.member_id, f.date_id,
           CASE WHEN d.date_id IS NULL THEN 'date'
                WHEN n.member_id IS NULL THEN 'member'
                WHEN n.num IS NULL THEN 'number'
                WHEN f.transline_amount IS NULL THEN 'amount' END AS reason
    FROM fact_transline f
    LEFT JOIN dim_date d ON d.date_id = f.date_id
    LEFT JOIN numbers n ON n.member_id = f.member_id
) WHERE reason IS NOT NULL
