-- Log-rank score per food member: event flag minus cumulative hazard.
WITH numbers AS (
    SELECT member_id,
           CASE WHEN regexp_full_match(trim(membership_num), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(membership_num) AS BIGINT) END AS num
    FROM dim_member_hist
),
visits AS (
    SELECT DISTINCT n.num AS member_id, d.date AS trs_date
    FROM fact_transline f
    JOIN dim_date d ON d.date_id = f.date_id
    JOIN numbers n ON n.member_id = f.member_id
    
    WHERE f.record_type = 1 AND f.lob_id = 1 AND d.finyear >= 2022
      AND n.num > 10000 AND n.num NOT IN (43, 76)
),
ranked AS (
    SELECT member_id, trs_date,
           row_number() OVER (PARTITION BY member_id ORDER BY trs_date) AS visit_no
    FROM visits
),
kept AS (SELECT member_id, trs_date, visit_no FROM ranked WHERE visit_no <= 2),
gaps AS (
    SELECT member_id, max(trs_date) - min(trs_date) AS gap
    FROM kept GROUP BY member_id
),
span AS (SELECT max(trs_date) - min(trs_date) AS span FROM kept),
durations AS (
    SELECT member_id,
           CAST(CASE WHEN gap > 0 THEN gap ELSE span END AS INTEGER) AS duration,
           CASE WHEN gap > 0 THEN 1 ELSE 0 END AS purchase
    FROM gaps CROSS JOIN span
),
risk AS (SELECT duration AS time, count(*) AS n_at, sum(purchase) AS d FROM durations GROUP BY duration),
hazard AS (
    SELECT time, sum(CAST(d AS DOUBLE) / n_risk) OVER (ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS h
    FROM (SELECT time, d, sum(n_at) OVER (ORDER BY time DESC) AS n_risk FROM risk)
)
SELECT u.member_id, u.duration, u.purchase, u.purchase - z.h AS score
FROM durations u JOIN hazard z ON z.time = u.duration
