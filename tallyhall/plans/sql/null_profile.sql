-- Nulls per sales column in bronze and silver.
WITH firsts AS (
  SELECT landing_id, file_path, file_format, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, landing_id) AS rn
    FROM landing_files) WHERE rn = 1
), ingested AS (
  SELECT s.* EXCLUDE (landing_id), f.landing_id, f.file_path, f.file_format, f.landed_at
  FROM sales_feed s JOIN firsts f ON s.landing_id = f.landing_id
), clean AS (
  SELECT * FROM ingested WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
), layers AS (
  SELECT 'bronze' AS layer, * FROM ingested UNION ALL SELECT 'silver', * FROM clean
), counted AS (
  SELECT layer, count(*) AS row_count,
    count(*) FILTER (WHERE transaction_id IS NULL) AS transaction_id, count(*) FILTER (WHERE transaction_date IS NULL) AS transaction_date,
    count(*) FILTER (WHERE customer_name IS NULL) AS customer_name, count(*) FILTER (WHERE email IS NULL) AS email,
    count(*) FILTER (WHERE delivery_address IS NULL) AS delivery_address, count(*) FILTER (WHERE city IS NULL) AS city,
    count(*) FILTER (WHERE state IS NULL) AS state, count(*) FILTER (WHERE zip_code IS NULL) AS zip_code,
    count(*) FILTER (WHERE product_id IS NULL) AS product_id, count(*) FILTER (WHERE product_name IS NULL) AS product_name,
    count(*) FILTER (WHERE category IS NULL) AS category, count(*) FILTER (WHERE price IS NULL) AS price,
    count(*) FILTER (WHERE quantity IS NULL) AS quantity, count(*) FILTER (WHERE discount IS NULL) AS discount,
    count(*) FILTER (WHERE total_amount IS NULL) AS total_amount, count(*) FILTER (WHERE payment_method IS NULL) AS payment_method
  FROM layers GROUP BY layer
)
SELECT layer, column_name, null_count, row_count
FROM counted UNPIVOT (null_count FOR column_name IN (transaction_id, transaction_date, customer_name, email, delivery_address, city, state, zip_code, product_id, product_name, category, price, quantity, discount, total_amount, payment_method))
