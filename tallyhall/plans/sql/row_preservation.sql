-- Transactions whose clean row count differs from their row count in the partial-key fact.
WITH firsts AS (
  SELECT landing_id, file_path, file_format, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, landing_id) AS rn
    FROM landing_files) WHERE rn = 1
), ingested AS (
  SELECT s.* EXCLUDE (landing_id), f.landing_id, f.file_path, f.file_format, f.landed_at
  FROM sales_feed s JOIN firsts f ON s.landing_id = f.landing_id
), clean AS (
  SELECT * FROM ingested WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
), loc AS (SELECT DISTINCT delivery_address, city, state, zip_code FROM clean),
cust AS (SELECT DISTINCT customer_name, email, delivery_address, city, state, zip_code FROM clean
         JOIN loc USING (delivery_address, city, state, zip_code)),
prod AS (SELECT DISTINCT product_id, product_name, category, price FROM clean),
f AS (SELECT s.transaction_id FROM clean s
      JOIN cust c ON s.customer_name = c.customer_name AND s.email = c.email
      JOIN prod p ON s.product_id = p.product_id
      JOIN loc l ON s.city = l.city AND s.state = l.state AND s.zip_code = l.zip_code),
sc AS (SELECT transaction_id, count(*) AS n FROM clean GROUP BY 1),
fc AS (SELECT transaction_id, count(*) AS n FROM f GROUP BY 1)
SELECT coalesce(sc.transaction_id, fc.transaction_id) AS transaction_id, coalesce(sc.n, 0) AS silver_rows, coalesce(fc.n, 0) AS fact_rows
FROM sc FULL OUTER JOIN fc ON sc.transaction_id = fc.transaction_id
WHERE coalesce(sc.n, 0) <> coalesce(fc.n, 0)
