-- The stored clean table's catalog name, description and row count.
WITH firsts AS (
  SELECT landing_id, file_path, file_format, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, landing_id) AS rn
    FROM landing_files) WHERE rn = 1
)
SELECT 'sales_silver' AS table_name,
       'Clean sales: ingested rows that carry both a transaction id and a product id.' AS description,
       count(*) AS row_count
FROM sales_feed s JOIN firsts f ON s.landing_id = f.landing_id
WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
