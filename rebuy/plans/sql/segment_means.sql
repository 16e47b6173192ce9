-- Trip, basket and spend means per line and promo year plus one overall row.
WITH numbers AS (
    SELECT member_id,
           CASE WHEN regexp_full_match(trim(membership_num), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(membership_num) AS BIGINT) END AS num
    FROM dim_member_hist
),
baskets AS (
    SELECT f.lob_id, n.num AS member_id, d.promoyear, d.promoweek, f.transaction_code,
           CAST(sum(f.transline_amount) AS DECIMAL(28, 2)) AS sales
    FROM fact_transline f
    JOIN dim_date d ON d.date_id = f.date_id
    JOIN numbers n ON n.member_id = f.member_id
    WHERE f.record_type = 1 AND f.cashier > 999 AND f.lob_id IN (1, 2) AND n.num NOT IN (43, 76)
    GROUP BY f.lob_id, n.num, d.promoyear, d.promoweek, f.transaction_code
),
years AS (
    SELECT lob_id, member_id, promoyear, count(*) AS trips, sum(sales) AS spend
    FROM baskets GROUP BY lob_id, member_id, promoyear
)
SELECT y.lob_id, y.promoyear, y.mean_trips, b.mean_basket, y.mean_spend
FROM (SELECT lob_id, promoyear, avg(CAST(trips AS DOUBLE)) AS mean_trips, avg(CAST(spend AS DOUBLE)) AS mean_spend
      FROM years GROUP BY lob_id, promoyear) y
JOIN (SELECT lob_id, promoyear, avg(CAST(sales AS DOUBLE)) AS mean_basket FROM baskets GROUP BY lob_id, promoyear) b
  USING (lob_id, promoyear)
UNION ALL
SELECT NULL, NULL,
       (SELECT avg(CAST(trips AS DOUBLE)) FROM years),
       (SELECT avg(CAST(sales AS DOUBLE)) FROM baskets),
       (SELECT avg(CAST(spend AS DOUBLE)) FROM years)
