-- Sales in the 14 days before and after each change of a product's daily price.
WITH firsts AS (
  SELECT landing_id, file_path, file_format, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, landing_id) AS rn
    FROM landing_files) WHERE rn = 1
), ingested AS (
  SELECT s.* EXCLUDE (landing_id), f.landing_id, f.file_path, f.file_format, f.landed_at
  FROM sales_feed s JOIN firsts f ON s.landing_id = f.landing_id
), clean AS (
  SELECT * FROM ingested WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
), dated AS (
  SELECT *, CAST(transaction_date AS DATE) AS day FROM clean WHERE transaction_date IS NOT NULL
), day_price AS (
  SELECT product_id, day, price FROM (
    SELECT product_id, day, price, row_number() OVER (PARTITION BY product_id, day ORDER BY count(*) DESC, price) AS rn
    FROM dated WHERE price IS NOT NULL GROUP BY 1, 2, 3) WHERE rn = 1
), changes AS (
  SELECT * FROM (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY day) AS old_price FROM day_price) WHERE price <> old_price
)
SELECT c.product_id, c.day AS change_date, c.old_price, c.price AS new_price,
       CAST(coalesce(sum(d.quantity) FILTER (d.day < c.day), 0) AS BIGINT) AS items_before,
       CAST(coalesce(sum(d.quantity) FILTER (d.day >= c.day), 0) AS BIGINT) AS items_after,
       coalesce(sum(d.total_amount) FILTER (d.day < c.day), 0) AS revenue_before,
       coalesce(sum(d.total_amount) FILTER (d.day >= c.day), 0) AS revenue_after
FROM changes c JOIN dated d ON d.product_id = c.product_id AND d.day BETWEEN c.day - 14 AND c.day + 13
GROUP BY 1, 2, 3, 4
