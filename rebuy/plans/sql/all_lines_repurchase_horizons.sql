-- Retail and pharmacy visits together: the repurchase curve read at 1, 7, 31 and 360 days.
WITH numbers AS (
    SELECT member_id,
           CASE WHEN regexp_full_match(trim(membership_num), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(membership_num) AS BIGINT) END AS num
    FROM dim_member_hist
),
visits AS (
    SELECT DISTINCT n.num AS member_id, d.date AS trs_date
    FROM (
        SELECT member_id, date_id FROM fact_transline WHERE record_type = 1
        UNION ALL
        SELECT member_id, date_id FROM fact_ph_transline
    ) f
    JOIN dim_date d ON d.date_id = f.date_id
    JOIN numbers n ON n.member_id = f.member_id
    WHERE d.finyear >= 2022 AND n.num IS NOT NULL AND n.num NOT IN (43, 76)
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
risk AS (
    SELECT duration AS time, count(*) AS n_at, sum(purchase) AS n_event
    FROM durations GROUP BY ALL
),
steps AS (
    SELECT time,
           CAST(sum(n_at) OVER (ORDER BY time DESC) AS BIGINT) AS n_risk,
           CAST(n_event AS BIGINT) AS n_event,
           CAST(n_at - n_event AS BIGINT) AS n_censor
    FROM risk
),
products AS (
    SELECT time, n_risk, n_event, n_censor,
           product(1.0 - CAST(n_event AS DOUBLE) / n_risk) OVER w AS survival,
           sum(CASE WHEN n_risk > n_event
                    THEN CAST(n_event AS DOUBLE) / (n_risk * (n_risk - n_event)) END) OVER w AS g
    FROM steps
    WINDOW w AS (ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
curve AS (
    SELECT time, n_risk, n_event, n_censor, survival,
           CASE WHEN survival > 0 THEN survival * sqrt(g) END AS std_err,
           CASE WHEN survival > 0 THEN survival * exp(-1.959963984540054 * sqrt(g)) END AS lower,
           CASE WHEN survival > 0 THEN least(survival * exp(1.959963984540054 * sqrt(g)), 1.0) END AS upper
    FROM products
),
horizons(h) AS (VALUES (1), (7), (31), (360)),
hp AS (SELECT h, lag(h) OVER (ORDER BY h) AS prev FROM horizons),
grid AS (SELECT hp.h, hp.prev FROM hp)
SELECT q.h AS time,
       (SELECT count(*) FROM durations x WHERE x.duration >= q.h) AS n_risk,
       (SELECT coalesce(sum(x.purchase), 0) FROM durations x
         WHERE x.duration <= q.h AND (q.prev IS NULL OR x.duration > q.prev)) AS n_event,
       CASE WHEN c.time IS NULL THEN 1.0 ELSE c.survival END AS survival,
       CASE WHEN c.time IS NULL THEN 0.0 ELSE c.std_err END AS std_err,
       CASE WHEN c.time IS NULL THEN 1.0 ELSE c.lower END AS lower,
       CASE WHEN c.time IS NULL THEN 1.0 ELSE c.upper END AS upper
FROM grid q
LEFT JOIN LATERAL (
    SELECT * FROM curve c WHERE c.time <= q.h ORDER BY c.time DESC LIMIT 1
) c ON TRUE
WHERE q.h <= (SELECT max(x.duration) FROM durations x WHERE TRUE)
