-- Customer gold rows with a missing or reversed purchase date range.
WITH firsts AS (
  SELECT landing_id, file_path, file_format, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, landing_id) AS rn
    FROM landing_files) WHERE rn = 1
), ingested AS (
  SELECT s.* EXCLUDE (landing_id), f.landing_id, f.file_path, f.file_format, f.landed_at
  FROM sales_feed s JOIN firsts f ON s.landing_id = f.landing_id
), clean AS (
  SELECT * FROM ingested WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
), g AS (
  SELECT customer_name, min(transaction_date) AS first_purchase_date, max(transaction_date) AS last_purchase_date
  FROM clean GROUP BY 1
)
SELECT customer_name, first_purchase_date, last_purchase_date,
       CASE WHEN first_purchase_date IS NULL OR last_purchase_date IS NULL THEN 'null' ELSE 'reversed' END AS reason
FROM g WHERE first_purchase_date IS NULL OR last_purchase_date IS NULL OR first_purchase_date > last_purchase_date
