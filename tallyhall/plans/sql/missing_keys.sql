-- Categories and customers of all clean rows absent from gold built at the 2024-04-15 cutoff.
WITH firsts AS (
  SELECT landing_id, file_path, file_format, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, landing_id) AS rn
    FROM landing_files) WHERE rn = 1
), ingested AS (
  SELECT s.* EXCLUDE (landing_id), f.landing_id, f.file_path, f.file_format, f.landed_at
  FROM sales_feed s JOIN firsts f ON s.landing_id = f.landing_id
), clean AS (
  SELECT * FROM ingested WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
), early AS (SELECT * FROM clean WHERE landed_at <= TIMESTAMP '2024-04-15 00:00:00')
SELECT 'category' AS kind, category AS key_value FROM (SELECT DISTINCT category FROM clean) s
WHERE NOT EXISTS (SELECT 1 FROM early e WHERE e.category IS NOT DISTINCT FROM s.category)
UNION ALL
SELECT 'customer', customer_name FROM (SELECT DISTINCT customer_name FROM clean) s
WHERE NOT EXISTS (SELECT 1 FROM early e WHERE e.customer_name IS NOT DISTINCT FROM s.customer_name)
