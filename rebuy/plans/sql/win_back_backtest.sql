-- Expected and actual returns in the 31 days after every past month end, scored with what was known then.
WITH numbers AS (
    SELECT member_id,
           CASE WHEN regexp_full_match(trim(membership_num), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(membership_num) AS BIGINT) END AS num
    FROM dim_member_hist
),
visits AS (
    SELECT DISTINCT n.num AS member_id, d.date AS day
    FROM fact_transline f JOIN dim_date d USING (date_id) JOIN numbers n ON n.member_id = f.member_id
    WHERE f.record_type = 1 AND f.lob_id = 1 AND d.finyear >= 2022 AND n.num > 10000
),
cutoffs AS (
    SELECT last_day(CAST(m AS DATE)) AS cutoff
    FROM (SELECT unnest(generate_series(date_trunc('month', min(day)), max(day), INTERVAL 1 MONTH)) AS m FROM visits)
    WHERE last_day(CAST(m AS DATE)) + 31 <= (SELECT max(day) FROM visits)
),
known AS (
    SELECT cutoff, member_id, day, row_number() OVER (PARTITION BY cutoff, member_id ORDER BY day) AS visit_no
    FROM cutoffs JOIN visits ON day <= cutoff
),
waits AS (
    SELECT cutoff, member_id, count(*) > 1 AS back,
           CASE WHEN count(*) > 1 THEN max(day) - min(day) ELSE cutoff - min(day) END AS t
    FROM known WHERE visit_no <= 2 GROUP BY cutoff, member_id
),
counts AS (SELECT cutoff, t, count(*) AS k, count(*) FILTER (back) AS d FROM waits GROUP BY cutoff, t),
risks AS (
    SELECT cutoff, t, d, sum(k) OVER (PARTITION BY cutoff ORDER BY t DESC) AS n FROM counts
),
curve AS (SELECT cutoff, t, product(1.0 - d / n) OVER (PARTITION BY cutoff ORDER BY t) AS s FROM risks),
chances AS (
    SELECT c.cutoff, c.t, 1 - (SELECT min(s) FROM curve x WHERE x.cutoff = c.cutoff AND x.t <= c.t + 31) / c.s AS chance
    FROM curve c
    WHERE c.t + 31 <= (SELECT max(t) FROM curve x WHERE x.cutoff = c.cutoff)
)
SELECT w.cutoff, CAST(w.t // 30 AS INTEGER) AS waited_30, count(*) AS members, sum(chance) AS expected,
       count(*) FILTER (EXISTS (SELECT 1 FROM visits v WHERE v.member_id = w.member_id AND v.day > w.cutoff AND v.day <= w.cutoff + 31)) AS returned
FROM waits w JOIN chances c ON c.cutoff = w.cutoff AND c.t = w.t
WHERE NOT w.back
GROUP BY 1, 2
