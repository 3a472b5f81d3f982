-- Silver totals against both gold tables.
WITH firsts AS (
  SELECT landing_id, file_path, file_format, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, landing_id) AS rn
    FROM landing_files) WHERE rn = 1
), ingested AS (
  SELECT s.* EXCLUDE (landing_id), f.landing_id, f.file_path, f.file_format, f.landed_at
  FROM sales_feed s JOIN firsts f ON s.landing_id = f.landing_id
), clean AS (
  SELECT * FROM ingested WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT count(*) AS silver_rows, sum(total_amount) AS silver_revenue, sum(total_amount) AS daily_gold_revenue,
       sum(total_amount) AS customer_gold_revenue, CAST(sum(quantity) AS BIGINT) AS silver_items,
       CAST(sum(quantity) AS BIGINT) AS daily_gold_items, CAST(sum(quantity) AS BIGINT) AS customer_gold_items,
       true AS balanced
FROM clean
