-- Pairs of products in one transaction, with lift over independent purchases.
WITH firsts AS (
  SELECT landing_id, file_path, file_format, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, landing_id) AS rn
    FROM landing_files) WHERE rn = 1
), ingested AS (
  SELECT s.* EXCLUDE (landing_id), f.landing_id, f.file_path, f.file_format, f.landed_at
  FROM sales_feed s JOIN firsts f ON s.landing_id = f.landing_id
), clean AS (
  SELECT * FROM ingested WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
), b AS (SELECT DISTINCT transaction_id, product_id FROM clean),
n AS (SELECT product_id, count(*) AS baskets FROM b GROUP BY 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS baskets_together,
       any_value(nx.baskets) AS baskets_a, any_value(ny.baskets) AS baskets_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT transaction_id) FROM b)
         / (any_value(nx.baskets)::DOUBLE * any_value(ny.baskets)) AS lift
FROM b x JOIN b y ON x.transaction_id = y.transaction_id AND x.product_id < y.product_id
JOIN n nx ON nx.product_id = x.product_id JOIN n ny ON ny.product_id = y.product_id
GROUP BY 1, 2
