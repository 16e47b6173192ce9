-- Food durations with the latest targeting snapshot from before the first purchase.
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
members AS (
    SELECT member_id, (SELECT min(k.trs_date) FROM kept k WHERE k.member_id = d.member_id) AS first_day, duration, purchase
    FROM durations d
)
SELECT m.member_id, m.first_day, m.duration, m.purchase, s.snapshot_id, s.snapshot_date,
       CAST(m.first_day - s.snapshot_date AS INTEGER) AS age_days, s.TotalQ, s.TotalScore, s.Cluster, s.Freqs
FROM members m
LEFT JOIN member_targeting_hist s ON s.snapshot_id = (
    SELECT h.snapshot_id FROM member_targeting_hist h
    WHERE h.MemberID = m.member_id AND h.snapshot_date < m.first_day
    ORDER BY h.snapshot_date DESC, h.snapshot_id DESC LIMIT 1
)
