-- Non-employees whose first online food sale falls in the cohort window.
WITH numbers AS (
    SELECT member_id,
           CASE WHEN regexp_full_match(trim(membership_num), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(membership_num) AS BIGINT) END AS num
    FROM dim_member_hist
),
cohort AS (
    SELECT n.num AS member_id, min(f.transline_datetime) AS first_purchase
    FROM fact_transline f
    JOIN dim_date d ON d.date_id = f.date_id
    JOIN numbers n ON n.member_id = f.member_id
    JOIN mx_members p ON p.memberid = n.num
    WHERE f.record_type = 1 AND f.lob_id = 1 AND f.cashier > 999
      AND upper(trim(p.isemployee)) = 'N'
    GROUP BY n.num
    HAVING min(f.transline_datetime) BETWEEN TIMESTAMP '2021-10-31 00:00:00' AND TIMESTAMP '2022-11-01 00:00:00'
)
SELECT member_id, first_purchase FROM cohort
