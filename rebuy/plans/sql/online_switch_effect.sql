-- Monthly food spend around the first online purchase, beside members who stay in stores.
WITH numbers AS (
    SELECT member_id,
           CASE WHEN regexp_full_match(trim(membership_num), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(membership_num) AS BIGINT) END AS num
    FROM dim_member_hist
),
sales AS (
    SELECT n.num AS member_id, year(d.date) * 12 + month(d.date) AS month, f.lob_id = 1 AS food, f.cashier > 999 AS online,
           f.transline_amount AS amount, f.transline_datetime AS t
    FROM fact_transline f JOIN dim_date d USING (date_id) JOIN numbers n ON n.member_id = f.member_id
    WHERE f.record_type = 1 AND n.num NOT IN (43, 76)
),
staff_free AS (SELECT memberid AS member_id FROM mx_members WHERE upper(trim(isemployee)) = 'N'),
firsts AS (
    SELECT member_id, min(t) AS t FROM sales
    WHERE food AND online AND member_id IN (SELECT member_id FROM staff_free) GROUP BY member_id
),
switchers AS (
    SELECT member_id, year(t) * 12 + month(t) AS month FROM firsts f
    WHERE t BETWEEN TIMESTAMP '2021-10-31' AND TIMESTAMP '2022-11-01'
      AND EXISTS (SELECT 1 FROM sales s WHERE s.member_id = f.member_id AND food AND NOT online AND s.month < year(f.t) * 12 + month(f.t))
),
peers AS (
    SELECT DISTINCT m.month, s.member_id
    FROM (SELECT DISTINCT month FROM switchers) m JOIN sales s ON s.month = m.month AND s.food AND NOT s.online
    WHERE s.member_id IN (SELECT member_id FROM staff_free)
      AND s.member_id NOT IN (SELECT member_id FROM sales WHERE online)
      AND EXISTS (SELECT 1 FROM sales e WHERE e.member_id = s.member_id AND e.food AND NOT e.online AND e.month < m.month)
),
spend AS (SELECT member_id, month, online, coalesce(sum(CAST(amount AS DOUBLE)), 0) AS v FROM sales WHERE food GROUP BY ALL),
around AS (SELECT CAST(unnest(generate_series(-6, 6)) AS INTEGER) AS k),
peer_means AS (
    SELECT p.month, k, avg(coalesce(v, 0)) AS v
    FROM peers p CROSS JOIN around LEFT JOIN spend s ON s.member_id = p.member_id AND s.month = p.month + k
    GROUP BY ALL
)
SELECT around.k AS months_after, count(*) AS members, avg(coalesce(s.v, 0)) AS store_spend, avg(coalesce(o.v, 0)) AS online_spend, avg(p.v) AS peer_spend
FROM switchers w CROSS JOIN around
LEFT JOIN spend s ON s.member_id = w.member_id AND s.month = w.month + around.k AND NOT s.online
LEFT JOIN spend o ON o.member_id = w.member_id AND o.month = w.month + around.k AND o.online
LEFT JOIN peer_means p ON p.month = w.month AND p.k = around.k
GROUP BY around.k
