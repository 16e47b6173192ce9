-- Online food baskets and mean basket value per member from promo year 2021.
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
)
SELECT member_id, count(*) AS trips, avg(CAST(sales AS DOUBLE)) AS mean_basket
FROM baskets WHERE promoyear >= 2021 AND lob_id = 1 GROUP BY member_id
