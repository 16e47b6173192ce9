-- Sale lines from fiscal year 2022 in promo weeks 9 to 37, with calendar columns.
SELECT f.transaction_code, f.member_id, f.transline_amount, d.date, d.finyear, d.promoyear, d.promoweek
FROM fact_transline f
JOIN dim_date d ON d.date_id = f.date_id
JOIN dim_member_hist h ON h.member_id = f.member_id
WHERE f.record_type = 1 AND d.finyear >= 2022 AND d.promoweek BETWEEN 9 AND 37
