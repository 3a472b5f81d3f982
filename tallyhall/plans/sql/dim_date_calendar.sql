-- Every day from the first to the last sale date, flagging days with sales.
WITH firsts AS (
  SELECT landing_id, file_path, file_format, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, landing_id) AS rn
    FROM landing_files) WHERE rn = 1
), ingested AS (
  SELECT s.* EXCLUDE (landing_id), f.landing_id, f.file_path, f.file_format, f.landed_at
  FROM sales_feed s JOIN firsts f ON s.landing_id = f.landing_id
), clean AS (
  SELECT * FROM ingested WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
), obs AS (SELECT DISTINCT CAST(transaction_date AS DATE) AS d FROM clean WHERE transaction_date IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS date_key FROM obs)
SELECT date_key, CAST(year(date_key) AS INT) AS year, CAST(month(date_key) AS INT) AS month,
       CAST(day(date_key) AS INT) AS day, date_key IN (SELECT d FROM obs) AS has_sales
FROM cal
