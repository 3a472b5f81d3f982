-- Each price a product sold at, with first and last sale and line count.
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
  SELECT product_id, price, count(*) AS lines, min(transaction_date) AS first_seen, max(transaction_date) AS last_seen
  FROM clean GROUP BY 1, 2
)
SELECT *, count(price) OVER (PARTITION BY product_id) AS prices_for_product FROM per
