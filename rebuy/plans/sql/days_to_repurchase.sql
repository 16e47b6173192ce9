-- First day by which 75% have bought again, for the food, fuel, wine and online curves.
SELECT 'food' AS curve, (
    SELECT CAST(min(time) AS INTEGER) FROM (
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
        )
        SELECT time, survival FROM curve
    ) WHERE survival <= 0.25 + 1e-12
) AS day
UNION ALL
SELECT 'fuel' AS curve, (
    SELECT CAST(min(time) AS INTEGER) FROM (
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
            JOIN mx_members p ON p.memberid = n.num
            WHERE f.record_type = 1 AND f.lob_id = 3 AND f.transline_amount > 0
              AND d.date BETWEEN DATE '2022-07-31' AND DATE '2023-08-01'
              AND n.num NOT IN (43, 76)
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
        )
        SELECT time, survival FROM curve
    ) WHERE survival <= 0.25 + 1e-12
) AS day
UNION ALL
SELECT 'wine' AS curve, (
    SELECT CAST(min(time) AS INTEGER) FROM (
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
            JOIN mx_members p ON p.memberid = n.num
            JOIN dim_item i ON i.item_id = f.item_id
            WHERE f.record_type = 1 AND f.lob_id = 2 AND f.transline_amount > 0
              AND d.date BETWEEN DATE '2022-07-31' AND DATE '2023-08-01'
              AND n.num NOT IN (43, 76)
              AND upper(i.major_cat_desc) LIKE '%WINE%' AND upper(i.minor_cat_desc) LIKE '%PRE 750%'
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
        )
        SELECT time, survival FROM curve
    ) WHERE survival <= 0.25 + 1e-12
) AS day
UNION ALL
SELECT 'online' AS curve, (
    SELECT CAST(min(time) AS INTEGER) FROM (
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
        visits AS (
            SELECT DISTINCT n.num AS member_id, d.date AS trs_date
            FROM fact_transline f
            JOIN dim_date d ON d.date_id = f.date_id
            JOIN numbers n ON n.member_id = f.member_id
            JOIN mx_members p ON p.memberid = n.num
            WHERE f.record_type = 1 AND f.cashier > 999 AND f.lob_id IN (1, 2)
              AND d.date BETWEEN DATE '2022-05-17' AND DATE '2022-11-01'
              AND n.num NOT IN (43, 76) AND n.num IN (SELECT member_id FROM cohort)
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
        )
        SELECT time, survival FROM curve
    ) WHERE survival <= 0.25 + 1e-12
) AS day
