-- Online cohort mean trips, basket and spend and member count per line and promo year.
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
baskets AS (
    SELECT f.lob_id, n.num AS member_id, d.promoyear, d.promoweek, f.transaction_code,
           CAST(sum(f.transline_amount) AS DECIMAL(28, 2)) AS sales
    FROM fact_transline f
    JOIN dim_date d ON d.date_id = f.date_id
    JOIN numbers n ON n.member_id = f.member_id
    WHERE f.record_type = 1 AND f.cashier > 999 AND f.lob_id IN (1, 2) AND n.num NOT IN (43, 76)
      AND d.date BETWEEN DATE '2021-10-01' AND DATE '2022-11-01'
      AND n.num IN (SELECT member_id FROM cohort)
    GROUP BY f.lob_id, n.num, d.promoyear, d.promoweek, f.transaction_code
),
years AS (
    SELECT lob_id, member_id, promoyear, count(*) AS trips, sum(sales) AS spend
    FROM baskets GROUP BY lob_id, member_id, promoyear
),
basket_means AS (
    SELECT lob_id, promoyear, avg(CAST(sales AS DOUBLE)) AS mean_basket FROM baskets GROUP BY lob_id, promoyear
)
SELECT y.lob_id, y.promoyear, avg(CAST(y.trips AS DOUBLE)) AS mean_trips, b.mean_basket,
       avg(CAST(y.spend AS DOUBLE)) AS mean_spend, count(*) AS members
FROM years y JOIN basket_means b USING (lob_id, promoyear)
GROUP BY y.lob_id, y.promoyear, b.mean_basket
