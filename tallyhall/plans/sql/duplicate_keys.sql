-- Order lines whose (transaction_id, product_id) occurs in more than one ingested row.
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
SELECT transaction_id, product_id, count(*) AS occurrences,
       count(DISTINCT (transaction_id, transaction_date, customer_name, email, delivery_address, city, state, zip_code, product_id, product_name, category, price, quantity, discount, total_amount, payment_method)) AS distinct_rows, count(DISTINCT file_path) AS files
FROM ingested WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
