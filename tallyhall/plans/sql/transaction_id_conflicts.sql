-- Transaction ids whose clean rows disagree on date, name or e-mail (null is a value).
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
  SELECT transaction_id,
         count(DISTINCT coalesce(CAST(transaction_date AS VARCHAR), '<null>')) AS dates,
         count(DISTINCT CASE WHEN customer_name IS NULL THEN '<null>' ELSE 'v' || customer_name END) AS names,
         count(DISTINCT CASE WHEN email IS NULL THEN '<null>' ELSE 'v' || email END) AS emails,
         count(*) AS row_count
  FROM clean GROUP BY 1
)
SELECT * FROM per WHERE dates > 1 OR names > 1 OR emails > 1
