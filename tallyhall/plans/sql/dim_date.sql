-- Observed sale dates with their parts.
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
SELECT DISTINCT CAST(transaction_date AS DATE) AS date_key,
       CAST(year(transaction_date) AS INT) AS year, CAST(month(transaction_date) AS INT) AS month,
       CAST(day(transaction_date) AS INT) AS day
FROM clean WHERE transaction_date IS NOT NULL
