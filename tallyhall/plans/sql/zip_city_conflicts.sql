-- Zip codes written with more than one (city, state) pair.
WITH firsts AS (
  SELECT landing_id, file_path, file_format, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, landing_id) AS rn
    FROM landing_files) WHERE rn = 1
), ingested AS (
  SELECT s.* EXCLUDE (landing_id), f.landing_id, f.file_path, f.file_format, f.landed_at
  FROM sales_feed s JOIN firsts f ON s.landing_id = f.landing_id
), clean AS (
  SELECT * FROM ingested WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
), pairs AS (SELECT DISTINCT zip_code, city, state FROM clean WHERE zip_code IS NOT NULL)
SELECT zip_code, count(*) AS variants, list_sort(list(DISTINCT city) FILTER (WHERE city IS NOT NULL)) AS cities
FROM pairs GROUP BY 1 HAVING count(*) > 1
