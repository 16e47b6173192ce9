-- Targeting features at the start of each month, from the food sales of the year before it.
WITH numbers AS (
    SELECT member_id,
           CASE WHEN regexp_full_match(trim(membership_num), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(membership_num) AS BIGINT) END AS num
    FROM dim_member_hist
),
lines AS (
    SELECT n.num AS member_id, d.date, f.transaction_code, f.transline_amount AS amount
    FROM fact_transline f JOIN dim_date d USING (date_id) JOIN numbers n ON n.member_id = f.member_id
    WHERE f.record_type = 1 AND f.lob_id = 1 AND n.num > 10000
),
snapshots AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(date)) + INTERVAL 1 MONTH,
                                       date_trunc('month', max(date)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS snapshot_date
    FROM lines
),
baskets AS (
    SELECT snapshot_date, member_id, transaction_code, sum(amount) AS value
    FROM snapshots JOIN lines ON date >= snapshot_date - INTERVAL 1 YEAR AND date < snapshot_date
    GROUP BY ALL
),
figures AS (
    SELECT snapshot_date, member_id, CAST(sum(amount) AS DOUBLE) AS score, count(DISTINCT date) AS freqs, max(date) AS last_day
    FROM snapshots JOIN lines ON date >= snapshot_date - INTERVAL 1 YEAR AND date < snapshot_date
    GROUP BY ALL
),
means AS (SELECT snapshot_date, member_id, avg(CAST(value AS DOUBLE)) AS basket FROM baskets GROUP BY ALL)
SELECT snapshot_date, member_id AS "MemberID",
       CAST(1 + 5 * (rank() OVER (PARTITION BY snapshot_date ORDER BY freqs) - 1)
                // count(*) OVER (PARTITION BY snapshot_date) AS INTEGER) AS "TotalQ",
       score AS "TotalScore", CAST(freqs AS INTEGER) AS "Freqs", basket AS "AvgBasket",
       CAST(snapshot_date - last_day AS INTEGER) AS "DaysSinceLast"
FROM figures JOIN means USING (snapshot_date, member_id)
