-- Customers (names) by month of first purchase, with active customers and revenue per month.
WITH firsts AS (
  SELECT landing_id, file_path, file_format, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, landing_id) AS rn
    FROM landing_files) WHERE rn = 1
), ingested AS (
  SELECT s.* EXCLUDE (landing_id), f.landing_id, f.file_path, f.file_format, f.landed_at
  FROM sales_feed s JOIN firsts f ON s.landing_id = f.landing_id
), clean AS (
  SELECT * FROM ingested WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
), dated AS (SELECT * FROM clean WHERE transaction_date IS NOT NULL AND customer_name IS NOT NULL),
f AS (SELECT customer_name, min(transaction_date) AS first FROM dated GROUP BY 1)
SELECT CAST(date_trunc('month', f.first) AS DATE) AS cohort_month,
       CAST(date_trunc('month', d.transaction_date) AS DATE) AS activity_month,
       count(DISTINCT d.customer_name) AS customers, sum(d.total_amount) AS revenue
FROM dated d JOIN f ON d.customer_name = f.customer_name
GROUP BY 1, 2
