-- Food repurchase curve per targeting cluster.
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
food_durations AS (
    SELECT member_id,
           CAST(CASE WHEN gap > 0 THEN gap ELSE span END AS INTEGER) AS duration,
           CASE WHEN gap > 0 THEN 1 ELSE 0 END AS purchase
    FROM gaps CROSS JOIN span
),
durations AS (
    SELECT DISTINCT t.Cluster, d.member_id, d.duration, d.purchase
    FROM food_durations d JOIN member_targeting t ON t.MemberID = d.member_id
),
risk AS (
    SELECT Cluster, duration AS time, count(*) AS n_at, sum(purchase) AS n_event
    FROM durations GROUP BY ALL
),
steps AS (
    SELECT Cluster, time,
           CAST(sum(n_at) OVER (PARTITION BY Cluster ORDER BY time DESC) AS BIGINT) AS n_risk,
           CAST(n_event AS BIGINT) AS n_event,
           CAST(n_at - n_event AS BIGINT) AS n_censor
    FROM risk
),
products AS (
    SELECT Cluster, time, n_risk, n_event, n_censor,
           product(1.0 - CAST(n_event AS DOUBLE) / n_risk) OVER w AS survival,
           sum(CASE WHEN n_risk > n_event
                    THEN CAST(n_event AS DOUBLE) / (n_risk * (n_risk - n_event)) END) OVER w AS g
    FROM steps
    WINDOW w AS (PARTITION BY Cluster ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
curve AS (
    SELECT Cluster, time, n_risk, n_event, n_censor, survival,
           CASE WHEN survival > 0 THEN survival * sqrt(g) END AS std_err,
           CASE WHEN survival > 0 THEN survival * exp(-1.959963984540054 * sqrt(g)) END AS lower,
           CASE WHEN survival > 0 THEN least(survival * exp(1.959963984540054 * sqrt(g)), 1.0) END AS upper
    FROM products
)
SELECT Cluster, time, n_risk, n_event, n_censor, survival, std_err, lower, upper FROM curve
