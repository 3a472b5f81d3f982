-- Values differing only in case or surrounding white space, per checked column.
WITH firsts AS (
  SELECT landing_id, file_path, file_format, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, landing_id) AS rn
    FROM landing_files) WHERE rn = 1
), ingested AS (
  SELECT s.* EXCLUDE (landing_id), f.landing_id, f.file_path, f.file_format, f.landed_at
  FROM sales_feed s JOIN firsts f ON s.landing_id = f.landing_id
), clean AS (
  SELECT * FROM ingested WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
), v AS (
  SELECT 'customer_name' AS column_name, customer_name AS raw FROM ingested
  UNION ALL SELECT 'email', email FROM ingested
  UNION ALL SELECT 'city', city FROM ingested
  UNION ALL SELECT 'product_name', product_name FROM ingested
  UNION ALL SELECT 'category', category FROM ingested
  UNION ALL SELECT 'payment_method', payment_method FROM ingested
)
SELECT column_name, lower(trim(raw)) AS normalized_value, list_sort(list(DISTINCT raw)) AS variants, count(*) AS row_count
FROM v WHERE raw IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT raw) > 1
