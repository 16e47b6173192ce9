-- Cumulative incidence of the first return after food, per line of business.
WITH numbers AS (
    SELECT member_id,
           CASE WHEN regexp_full_match(trim(membership_num), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(membership_num) AS BIGINT) END AS num
    FROM dim_member_hist
),
lines AS (
    SELECT lob_id, member_id, date_id FROM fact_transline WHERE record_type = 1
    UNION ALL
    SELECT 6, member_id, date_id FROM fact_ph_transline
),
visits AS (
    SELECT DISTINCT l.lob_id, n.num AS member_id, d.date AS day
    FROM lines l JOIN dim_date d USING (date_id) JOIN numbers n USING (member_id)
    WHERE d.finyear >= 2022 AND n.num > 10000
),
starts AS (SELECT member_id, min(day) AS start FROM visits WHERE lob_id = 1 GROUP BY member_id),
backs AS (
    SELECT s.member_id, s.start,
           (SELECT min(v.day) FROM visits v WHERE v.member_id = s.member_id AND v.day > s.start) AS back
    FROM starts s
),
waits AS (
    SELECT b.member_id,
           coalesce(b.back, (SELECT max(day) FROM visits)) - b.start AS duration,
           (SELECT min(v.lob_id) FROM visits v WHERE v.member_id = b.member_id AND v.day = b.back) AS lob_id
    FROM backs b
),
days AS (SELECT duration AS t, count(lob_id) AS d FROM waits GROUP BY duration),
risks AS (
    SELECT t, d, (SELECT count(*) FROM waits w WHERE w.duration >= days.t) AS n FROM days
),
curve AS (
    SELECT t, n, coalesce(product(1.0 - d / n) OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1.0) AS s
    FROM risks
),
horizons(h) AS (VALUES (1), (7), (31), (360)),
found AS (
    SELECT w.lob_id, h.h, count(CASE WHEN w.duration <= h.h THEN 1 END) AS members,
           coalesce(sum(CASE WHEN w.duration <= h.h THEN c.s / c.n END), 0.0) AS incidence
    FROM waits w JOIN curve c ON c.t = w.duration CROSS JOIN horizons h
    WHERE w.lob_id IS NOT NULL
    GROUP BY w.lob_id, h.h
)
SELECT h AS time, lob_id, members, incidence FROM found
