-- Clean rows that landed more than a day after the sale, per sale day.
WITH firsts AS (
  SELECT landing_id, file_path, file_format, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, landing_id) AS rn
    FROM landing_files) WHERE rn = 1
), ingested AS (
  SELECT s.* EXCLUDE (landing_id), f.landing_id, f.file_path, f.file_format, f.landed_at
  FROM sales_feed s JOIN firsts f ON s.landing_id = f.landing_id
), clean AS (
  SELECT * FROM ingested WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
), d AS (
  SELECT *, epoch_us(landed_at) - epoch_us(transaction_date) AS delay_us FROM clean
)
SELECT CAST(transaction_date AS DATE) AS sale_date, count(*) AS late_rows, sum(total_amount) AS late_revenue,
       max(delay_us) / 3600000000.0 AS max_delay_hours
FROM d WHERE delay_us > 86400000000 GROUP BY 1
