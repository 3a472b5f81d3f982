-- Clean sales whose (name, e-mail) is absent from the project-style customer dimension.
WITH firsts AS (
  SELECT landing_id, file_path, file_format, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, landing_id) AS rn
    FROM landing_files) WHERE rn = 1
), ingested AS (
  SELECT s.* EXCLUDE (landing_id), f.landing_id, f.file_path, f.file_format, f.landed_at
  FROM sales_feed s JOIN firsts f ON s.landing_id = f.landing_id
), clean AS (
  SELECT * FROM ingested WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
), cust AS (SELECT DISTINCT customer_name, email FROM clean
               WHERE delivery_address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND zip_code IS NOT NULL)
SELECT transaction_id, customer_name, email,
       CASE WHEN customer_name IS NULL OR email IS NULL THEN 'null key' ELSE 'no parent' END AS reason
FROM clean s WHERE NOT EXISTS (SELECT 1 FROM cust c WHERE c.customer_name = s.customer_name AND c.email = s.email)
