-- Premium wine sales per promo year, member and minor category.
WITH numbers AS (
    SELECT member_id,
           CASE WHEN regexp_full_match(trim(membership_num), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(membership_num) AS BIGINT) END AS num
    FROM dim_member_hist
),
member_sales AS (
    SELECT d.promoyear, n.num AS member_id, i.minor_cat_desc,
           CAST(sum(f.transline_amount) AS DECIMAL(28, 2)) AS sales
    FROM fact_transline f
    JOIN dim_date d ON d.date_id = f.date_id
    JOIN numbers n ON n.member_id = f.member_id
    JOIN dim_item i ON i.item_id = f.item_id
    WHERE f.record_type IN (1, 4, 5) AND f.lob_id = 2 AND d.promoyear IN (2022, 2023)
  AND d.promoweek BETWEEN 9 AND 37 AND upper(i.major_cat_desc) LIKE '%WINE%' AND upper(i.minor_cat_desc) LIKE '%PRE 750%' AND n.num IS NOT NULL
    GROUP BY d.promoyear, n.num, i.minor_cat_desc
)
SELECT * FROM member_sales
