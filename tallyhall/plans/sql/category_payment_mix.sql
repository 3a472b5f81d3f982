-- Revenue per category and payment method, with the method's share of the category.
WITH firsts AS (
  SELECT landing_id, file_path, file_format, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, landing_id) AS rn
    FROM landing_files) WHERE rn = 1
), ingested AS (
  SELECT s.* EXCLUDE (landing_id), f.landing_id, f.file_path, f.file_format, f.landed_at
  FROM sales_feed s JOIN firsts f ON s.landing_id = f.landing_id
), clean AS (
  SELECT * FROM ingested WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
), per AS (
  SELECT category, payment_method, count(*) AS lines, sum(total_amount) AS revenue FROM clean GROUP BY 1, 2
)
SELECT category, payment_method, lines, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY category) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY category) AS DOUBLE) END AS revenue_share
FROM per
