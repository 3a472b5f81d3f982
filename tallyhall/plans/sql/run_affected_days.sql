-- Per run and sale day: clean rows the run brought in.
WITH firsts AS (
  SELECT landing_id, file_path, file_format, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, landing_id) AS rn
    FROM landing_files) WHERE rn = 1
), ingested AS (
  SELECT s.* EXCLUDE (landing_id), f.landing_id, f.file_path, f.file_format, f.landed_at
  FROM sales_feed s JOIN firsts f ON s.landing_id = f.landing_id
), clean AS (
  SELECT * FROM ingested WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
), assigned AS (
  SELECT f.*, r.run_id, r.started_at AS run_started_at
  FROM firsts f ASOF LEFT JOIN ingest_runs r ON f.landed_at <= r.started_at
)
SELECT a.run_id, CAST(c.transaction_date AS DATE) AS sale_date, count(*) AS new_rows,
       CAST(datediff('day', CAST(c.transaction_date AS DATE), CAST(max(a.run_started_at) AS DATE)) AS INT) AS days_back
FROM clean c JOIN assigned a ON c.landing_id = a.landing_id
WHERE a.run_id IS NOT NULL GROUP BY 1, 2
