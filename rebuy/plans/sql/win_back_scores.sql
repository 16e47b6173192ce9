-- Chance of a second food purchase within 31 and 360 more days, given the wait so far.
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
last_day AS (SELECT max(trs_date) AS last_day FROM visits),
firsts AS (SELECT member_id, min(trs_date) AS first_day FROM kept GROUP BY member_id),
waits AS (
    SELECT g.member_id,
           CAST(CASE WHEN g.gap > 0 THEN g.gap ELSE l.last_day - f.first_day END AS INTEGER) AS duration,
           CASE WHEN g.gap > 0 THEN 1 ELSE 0 END AS purchase
    FROM gaps g JOIN firsts f USING (member_id) CROSS JOIN last_day l
),
risks AS (
    SELECT duration AS t, sum(purchase) AS d, (SELECT count(*) FROM waits w WHERE w.duration >= waits.duration) AS n
    FROM waits GROUP BY duration
),
curve AS (SELECT t, product(1.0 - d / n) OVER (ORDER BY t) AS s FROM risks),
asked AS (SELECT member_id, duration AS waited FROM waits WHERE purchase = 0)
SELECT member_id, waited,
       CASE WHEN waited + 31 <= (SELECT max(t) FROM curve)
            THEN 1.0 - (SELECT min(s) FROM curve WHERE t <= waited + 31) / (SELECT min(s) FROM curve WHERE t <= waited)
       END AS chance_31,
       CASE WHEN waited + 360 <= (SELECT max(t) FROM curve)
            THEN 1.0 - (SELECT min(s) FROM curve WHERE t <= waited + 360) / (SELECT min(s) FROM curve WHERE t <= waited)
       END AS chance_360
FROM asked
