-- Sales and line count per line of business, profiled member, loyalty level and day.
WITH numbers AS (
    SELECT member_id,
           CASE WHEN regexp_full_match(trim(membership_num), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(membership_num) AS BIGINT) END AS num
    FROM dim_member_hist
)
SELECT f.lob_id, n.num AS member_id, p.lv, d.date AS trs_date,
       CAST(sum(f.transline_amount) AS DECIMAL(28, 2)) AS sales,
       count(*) AS lines
FROM fact_transline f
JOIN dim_date d ON d.date_id = f.date_id
JOIN numbers n ON n.member_id = f.member_id
JOIN mx_members p ON p.memberid = n.num
WHERE f.record_type = 1 AND n.num NOT IN (43, 76)
GROUP BY f.lob_id, n.num, p.lv, d.date
