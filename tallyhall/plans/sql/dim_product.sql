-- Distinct product variants with a hashed surrogate key.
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
), d AS (SELECT DISTINCT product_id, product_name, category, price FROM clean),
h AS (SELECT *, md5(concat_ws('|',
      CASE WHEN product_id IS NULL THEN 'N' ELSE length(CAST(product_id AS VARCHAR)) || ':' || CAST(product_id AS VARCHAR) END,
      CASE WHEN product_name IS NULL THEN 'N' ELSE length(CAST(product_name AS VARCHAR)) || ':' || CAST(product_name AS VARCHAR) END,
      CASE WHEN category IS NULL THEN 'N' ELSE length(CAST(category AS VARCHAR)) || ':' || CAST(category AS VARCHAR) END,
      CASE WHEN price IS NULL THEN 'N' ELSE length(CAST(price AS VARCHAR)) || ':' || CAST(price AS VARCHAR) END)) AS ph FROM d)
SELECT substr(ph,1,8)||'-'||substr(ph,9,4)||'-'||substr(ph,13,4)||'-'||substr(ph,17,4)||'-'||substr(ph,21,12) AS product_key, product_id, product_name, category, price FROM h
