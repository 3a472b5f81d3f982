-- E-mails clustered through shared addresses (reachability by recursion).
WITH RECURSIVE firsts AS (
  SELECT landing_id, file_path, file_format, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, landing_id) AS rn
    FROM landing_files) WHERE rn = 1
), clean AS (
  SELECT s.* FROM sales_feed s JOIN firsts f ON s.landing_id = f.landing_id
  WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
), r AS (
  SELECT *, lower(trim(email)) AS e FROM clean WHERE email IS NOT NULL
), links AS (
  SELECT DISTINCT e, delivery_address, city, state, zip_code FROM r
  WHERE delivery_address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND zip_code IS NOT NULL
), pairs AS (
  SELECT DISTINCT a.e AS src, b.e AS dst FROM links a JOIN links b
    ON a.delivery_address = b.delivery_address AND a.city = b.city AND a.state = b.state AND a.zip_code = b.zip_code
), reach(src, dst) AS (
  SELECT DISTINCT e, e FROM r
  UNION
  SELECT reach.src, pairs.dst FROM reach JOIN pairs ON reach.dst = pairs.src
), cluster AS (
  SELECT src AS e, min(dst) AS cluster_id FROM reach GROUP BY 1
)
SELECT c.e AS email, c.cluster_id,
       (SELECT count(*) FROM cluster c2 WHERE c2.cluster_id = c.cluster_id) AS cluster_emails,
       (SELECT count(*) FROM (SELECT DISTINCT l.delivery_address, l.city, l.state, l.zip_code FROM links l
                              JOIN cluster c3 ON l.e = c3.e WHERE c3.cluster_id = c.cluster_id)) AS cluster_addresses,
       (SELECT count(DISTINCT r.customer_name) FROM r JOIN cluster c4 ON r.e = c4.e WHERE c4.cluster_id = c.cluster_id) AS cluster_names
FROM cluster c
