-- Expected repeat shopping days per member within 30 to 720 days of the first.
WITH numbers AS (
    SELECT member_id,
           CASE WHEN regexp_full_match(trim(membership_num), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(membership_num) AS BIGINT) END AS num
    FROM dim_member_hist
),
visits AS (
    SELECT DISTINCT f.lob_id, n.num AS member_id, d.date AS day
    FROM fact_transline f JOIN dim_date d USING (date_id) JOIN numbers n USING (member_id)
    WHERE f.record_type = 1 AND d.finyear >= 2022 AND n.num > 10000
),
members AS (
    SELECT lob_id, member_id, min(day) AS start, (SELECT max(day) FROM visits) - min(day) AS follow_up
    FROM visits GROUP BY lob_id, member_id
),
again AS (
    SELECT v.lob_id, v.day - m.start AS u, count(*) AS e
    FROM visits v JOIN members m USING (lob_id, member_id) WHERE v.day > m.start
    GROUP BY v.lob_id, v.day - m.start
),
rates AS (
    SELECT a.lob_id, a.u, a.e / (SELECT count(*) FROM members m WHERE m.lob_id = a.lob_id AND m.follow_up >= a.u) AS rate
    FROM again a
),
grid AS (SELECT DISTINCT m.lob_id, CAST(t.day AS INTEGER) AS day FROM members m CROSS JOIN range(30, 721, 30) t(day)),
counted AS (
    SELECT g.lob_id, g.day,
           (SELECT count(*) FROM members m WHERE m.lob_id = g.lob_id AND m.follow_up >= g.day) AS n_risk,
           coalesce((SELECT sum(rate) FROM rates r WHERE r.lob_id = g.lob_id AND r.u <= g.day), 0.0) AS visits
    FROM grid g
)
SELECT lob_id, day, n_risk, visits FROM counted WHERE n_risk > 0
