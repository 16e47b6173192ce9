-- Online cohort survival per line of business at 1, 7, 31 and 360 days, with members.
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
),
pairs AS (
    SELECT DISTINCT n.num AS member_id, d.date AS trs_date, f.lob_id
    FROM fact_transline f
    JOIN dim_date d ON d.date_id = f.date_id
    JOIN numbers n ON n.member_id = f.member_id
    JOIN mx_members p ON p.memberid = n.num
    WHERE f.record_type = 1 AND f.cashier > 999 AND f.lob_id IN (1, 2)
      AND d.date BETWEEN DATE '2021-10-31' AND DATE '2022-11-01'
      AND n.num > 10000 AND n.num NOT IN (43, 76)
      AND n.num IN (SELECT member_id FROM cohort)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY trs_date, lob_id) AS k
    FROM pairs
),
kept AS (SELECT * FROM ranked WHERE k <= 2),
gaps AS (SELECT member_id, max(trs_date) - min(trs_date) AS gap FROM kept GROUP BY member_id),
span AS (SELECT max(trs_date) - min(trs_date) AS span FROM kept),
durations AS (
    SELECT DISTINCT k.lob_id, k.member_id,
           CAST(CASE WHEN g.gap > 0 THEN g.gap ELSE s.span END AS INTEGER) AS duration,
           CASE WHEN g.gap > 0 THEN 1 ELSE 0 END AS purchase
    FROM kept k JOIN gaps g USING (member_id) CROSS JOIN span s
),
risk AS (
    SELECT lob_id, duration AS time, count(*) AS n_at, sum(purchase) AS n_event
    FROM durations GROUP BY ALL
),
steps AS (
    SELECT lob_id, time,
           CAST(sum(n_at) OVER (PARTITION BY lob_id ORDER BY time DESC) AS BIGINT) AS n_risk,
           CAST(n_event AS BIGINT) AS n_event,
           CAST(n_at - n_event AS BIGINT) AS n_censor
    FROM risk
),
products AS (
    SELECT lob_id, time, n_risk, n_event, n_censor,
           product(1.0 - CAST(n_event AS DOUBLE) / n_risk) OVER w AS survival,
           sum(CASE WHEN n_risk > n_event
                    THEN CAST(n_event AS DOUBLE) / (n_risk * (n_risk - n_event)) END) OVER w AS g
    FROM steps
    WINDOW w AS (PARTITION BY lob_id ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
curve AS (
    SELECT lob_id, time, n_risk, n_event, n_censor, survival,
           CASE WHEN survival > 0 THEN survival * sqrt(g) END AS std_err,
           CASE WHEN survival > 0 THEN survival * exp(-1.959963984540054 * sqrt(g)) END AS lower,
           CASE WHEN survival > 0 THEN least(survival * exp(1.959963984540054 * sqrt(g)), 1.0) END AS upper
    FROM products
),
horizons(h) AS (VALUES (1), (7), (31), (360)),
hp AS (SELECT h, lag(h) OVER (ORDER BY h) AS prev FROM horizons),
grid AS (SELECT s.lob_id, hp.h, hp.prev FROM (SELECT DISTINCT lob_id FROM durations) s CROSS JOIN hp)
SELECT q.lob_id, q.h AS time,
       (SELECT count(*) FROM durations x WHERE x.lob_id IS NOT DISTINCT FROM q.lob_id AND x.duration >= q.h) AS n_risk,
       (SELECT coalesce(sum(x.purchase), 0) FROM durations x
         WHERE x.lob_id IS NOT DISTINCT FROM q.lob_id AND x.duration <= q.h AND (q.prev IS NULL OR x.duration > q.prev)) AS n_event,
       CASE WHEN c.time IS NULL THEN 1.0 ELSE c.survival END AS survival,
       CASE WHEN c.time IS NULL THEN 0.0 ELSE c.std_err END AS std_err,
       CASE WHEN c.time IS NULL THEN 1.0 ELSE c.lower END AS lower,
       CASE WHEN c.time IS NULL THEN 1.0 ELSE c.upper END AS upper,
       (SELECT count(DISTINCT x.member_id) FROM durations x WHERE x.lob_id = q.lob_id) AS members
FROM grid q
LEFT JOIN LATERAL (
    SELECT * FROM curve c WHERE c.lob_id IS NOT DISTINCT FROM q.lob_id AND c.time <= q.h ORDER BY c.time DESC LIMIT 1
) c ON TRUE
WHERE q.h <= (SELECT max(x.duration) FROM durations x WHERE x.lob_id IS NOT DISTINCT FROM q.lob_id AND TRUE)
