-- Share of each first-purchase month's members buying in each later month.
WITH numbers AS (
    SELECT member_id,
           CASE WHEN regexp_full_match(trim(membership_num), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(membership_num) AS BIGINT) END AS num
    FROM dim_member_hist
),
days AS (
    SELECT DISTINCT n.num AS member_id, d.date
    FROM fact_transline f
    JOIN dim_date d ON d.date_id = f.date_id
    JOIN numbers n ON n.member_id = f.member_id
    WHERE f.record_type = 1 AND n.num NOT IN (43, 76)
),
firsts AS (SELECT member_id, CAST(date_trunc('month', min(date)) AS DATE) AS cohort_month FROM days GROUP BY member_id),
sizes AS (SELECT cohort_month, count(*) AS size FROM firsts GROUP BY cohort_month),
active AS (SELECT DISTINCT member_id, CAST(date_trunc('month', date) AS DATE) AS month FROM days)
SELECT f.cohort_month,
       CAST((year(a.month) - year(f.cohort_month)) * 12 + month(a.month) - month(f.cohort_month) AS INTEGER) AS months_after,
       count(*) AS members,
       count(*) / max(s.size) AS share
FROM firsts f JOIN active a USING (member_id) JOIN sizes s USING (cohort_month)
GROUP BY f.cohort_month, months_after
