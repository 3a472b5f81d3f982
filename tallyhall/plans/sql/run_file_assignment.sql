-- For each landing, the run that read its path, or whether it was ignored.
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
SELECT l.landing_id, l.file_path, l.landed_at,
       CASE WHEN l.landing_id = a.landing_id THEN a.run_id END AS run_id,
       CASE WHEN l.landing_id = a.landing_id THEN a.run_started_at END AS run_started_at,
       (l.landing_id <> a.landing_id AND a.run_id IS NOT NULL) AS ignored
FROM landing_files l JOIN assigned a USING (file_path)
