-- One row per food member: first and second day, duration, outcome, loyalty level.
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
    SELECT member_id, min(trs_date) AS first_day, max(trs_date) AS last_day,
           max(trs_date) - min(trs_date) AS gap
    FROM kept GROUP BY member_id
),
span AS (SELECT max(trs_date) - min(trs_date) AS span FROM kept)
SELECT g.member_id, g.first_day,
       CASE WHEN g.gap > 0 THEN g.last_day END AS second_day,
       CAST(CASE WHEN g.gap > 0 THEN g.gap ELSE s.span END AS INTEGER) AS duration,
       CASE WHEN g.gap > 0 THEN 1 ELSE 0 END AS purchase,
       upper(trim(p.lv)) AS lv
FROM gaps g CROSS JOIN span s
LEFT JOIN mx_members p ON p.memberid = g.member_id
