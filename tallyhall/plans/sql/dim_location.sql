-- Distinct delivery addresses with a hashed surrogate key.
-- Keys: md5 of the natural key, each part written as <length>:<text> or N for null, laid out 8-4-4-4-12.
WITH firsts AS (
  SELECT landing_id, file_path, file_format, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, landing_id) AS rn
    FROM landing_files) WHERE rn = 1
), ingested AS (
  SELECT s.* EXCLUDE (landing_id), f.landing_id, f.file_path, f.file_format, f.landed_at
  FROM sales_feed s JOIN firsts f ON s.landing_id = f.landing_id
), clean AS (
  SELECT * FROM ingested WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
), d AS (SELECT DISTINCT delivery_address, city, state, zip_code FROM clean),
h AS (SELECT *, md5(concat_ws('|',
      CASE WHEN delivery_address IS NULL THEN 'N' ELSE length(CAST(delivery_address AS VARCHAR)) || ':' || CAST(delivery_address AS VARCHAR) END,
      CASE WHEN city IS NULL THEN 'N' ELSE length(CAST(city AS VARCHAR)) || ':' || CAST(city AS VARCHAR) END,
      CASE WHEN state IS NULL THEN 'N' ELSE length(CAST(state AS VARCHAR)) || ':' || CAST(state AS VARCHAR) END,
      CASE WHEN zip_code IS NULL THEN 'N' ELSE length(CAST(zip_code AS VARCHAR)) || ':' || CAST(zip_code AS VARCHAR) END)) AS lh FROM d)
SELECT substr(lh,1,8)||'-'||substr(lh,9,4)||'-'||substr(lh,13,4)||'-'||substr(lh,17,4)||'-'||substr(lh,21,12) AS location_key, delivery_address, city, state, zip_code FROM h
