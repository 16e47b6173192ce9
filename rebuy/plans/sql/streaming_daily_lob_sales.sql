-- Sales and line count per line of business, store and day.
SELECT f.lob_id, f.store_id, d.date, CAST(sum(f.transline_amount) AS DECIMAL(28, 2)) AS sales, count(*) AS lines
FROM fact_transline f JOIN dim_date d ON d.date_id = f.date_id
WHERE f.record_type = 1
GROUP BY f.lob_id, f.store_id, d.date
