-- Distinct members per line of business in the online cohort durations.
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
)
SELECT lob_id, count(DISTINCT member_id) AS members FROM durations GROUP BY lob_id
