-- Active, new, retained, reactivated and lost members per line of business and month.
WITH numbers AS (
    SELECT member_id,
           CASE WHEN regexp_full_match(trim(membership_num), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(membership_num) AS BIGINT) END AS num
    FROM dim_member_hist
),
active AS (
    SELECT DISTINCT f.lob_id, n.num AS member_id, CAST(date_trunc('month', d.date) AS DATE) AS month
    FROM fact_transline f JOIN dim_date d USING (date_id) JOIN numbers n USING (member_id)
    WHERE f.record_type = 1 AND n.num NOT IN (43, 76)
),
months AS (
    SELECT lob_id, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM active GROUP BY lob_id
),
marked AS (
    SELECT a.lob_id, a.month,
           NOT EXISTS (SELECT 1 FROM active b WHERE b.lob_id = a.lob_id AND b.member_id = a.member_id AND b.month < a.month) AS is_new,
           EXISTS (SELECT 1 FROM active b WHERE b.lob_id = a.lob_id AND b.member_id = a.member_id
                   AND b.month = a.month - INTERVAL 1 MONTH) AS is_kept,
           NOT EXISTS (SELECT 1 FROM active b WHERE b.lob_id = a.lob_id AND b.member_id = a.member_id
                       AND b.month = a.month + INTERVAL 1 MONTH) AS is_leaving
    FROM active a
),
counted AS (
    SELECT lob_id, month, count(*) AS active, count_if(is_new) AS new, count_if(is_kept) AS retained,
           count_if(NOT is_new AND NOT is_kept) AS reactivated, count_if(is_leaving) AS leaving
    FROM marked GROUP BY lob_id, month
)
SELECT m.lob_id, m.month, coalesce(c.active, 0) AS active, coalesce(c.new, 0) AS new, coalesce(c.retained, 0) AS retained,
       coalesce(c.reactivated, 0) AS reactivated, coalesce(p.leaving, 0) AS lost
FROM months m
LEFT JOIN counted c ON c.lob_id = m.lob_id AND c.month = m.month
LEFT JOIN counted p ON p.lob_id = m.lob_id AND p.month = m.month - INTERVAL 1 MONTH
