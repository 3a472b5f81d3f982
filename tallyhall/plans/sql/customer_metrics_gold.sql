-- Purchase metrics per customer name over clean rows.
WITH firsts AS (
  SELECT landing_id, file_path, file_format, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, landing_id) AS rn
    FROM landing_files) WHERE rn = 1
), ingested AS (
  SELECT s.* EXCLUDE (landing_id), f.landing_id, f.file_path, f.file_format, f.landed_at
  FROM sales_feed s JOIN firsts f ON s.landing_id = f.landing_id
), clean AS (
  SELECT * FROM ingested WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT customer_name,
       count(DISTINCT transaction_id) AS total_purchases,
       sum(total_amount) AS total_spent,
       CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS average_purchase_value,
       count(DISTINCT category) AS unique_categories_bought,
       max(transaction_date) AS last_purchase_date,
       min(transaction_date) AS first_purchase_date,
       CAST(sum(quantity) AS BIGINT) AS total_items_bought,
       sum(discount) AS total_savings
FROM clean GROUP BY 1
