-- Customers with scores from 1 to 5: one plus the whole fifths of customers with a smaller value.
WITH firsts AS (
  SELECT landing_id, file_path, file_format, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, landing_id) AS rn
    FROM landing_files) WHERE rn = 1
), ingested AS (
  SELECT s.* EXCLUDE (landing_id), f.landing_id, f.file_path, f.file_format, f.landed_at
  FROM sales_feed s JOIN firsts f ON s.landing_id = f.landing_id
), clean AS (
  SELECT * FROM ingested WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
), c AS (
  SELECT customer_name, max(transaction_date) AS last_purchase_date,
         count(DISTINCT transaction_id) AS total_purchases, sum(total_amount) AS total_spent
  FROM clean WHERE customer_name IS NOT NULL GROUP BY 1)
SELECT *,
  CASE WHEN last_purchase_date IS NOT NULL THEN CAST(1 + (5 * (rank() OVER (PARTITION BY last_purchase_date IS NULL ORDER BY last_purchase_date) - 1)) // count(last_purchase_date) OVER () AS INTEGER) END AS recency_score,
  CASE WHEN total_purchases IS NOT NULL THEN CAST(1 + (5 * (rank() OVER (PARTITION BY total_purchases IS NULL ORDER BY total_purchases) - 1)) // count(total_purchases) OVER () AS INTEGER) END AS frequency_score,
  CASE WHEN total_spent IS NOT NULL THEN CAST(1 + (5 * (rank() OVER (PARTITION BY total_spent IS NULL ORDER BY total_spent) - 1)) // count(total_spent) OVER () AS INTEGER) END AS monetary_score
FROM c
