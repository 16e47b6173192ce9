-- Sale lines of profiled members with loyalty level and employee flag.
WITH numbers AS (
    SELECT member_id,
           CASE WHEN regexp_full_match(trim(membership_num), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(membership_num) AS BIGINT) END AS num
    FROM dim_member_hist
)
SELECT n.num AS member_id, d.date AS trs_date, f.lob_id, f.transline_amount, p.lv, p.isemployee
FROM fact_transline f
JOIN dim_date d ON d.date_id = f.date_id
JOIN numbers n ON n.member_id = f.member_id
JOIN mx_members p ON p.memberid = n.num
WHERE f.record_type = 1
