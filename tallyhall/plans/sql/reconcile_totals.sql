-- Revenue per sale day in silver against daily gold (built from the same rows).
WITH firsts AS (
  SELECT landing_id, file_path, file_format, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, landing_id) AS rn
    FROM landing_files) WHERE rn = 1
), ingested AS (
  SELECT s.* EXCLUDE (landing_id), f.landing_id, f.file_path, f.file_format, f.landed_at
  FROM sales_feed s JOIN firsts f ON s.landing_id = f.landing_id
), clean AS (
  SELECT * FROM ingested WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
), s AS (SELECT CAST(transaction_date AS DATE) AS sale_date, sum(total_amount) AS rev FROM clean GROUP BY 1),
g AS (SELECT sale_date, sum(total_revenue) AS rev FROM (
        SELECT CAST(transaction_date AS DATE) AS sale_date, category, sum(total_amount) AS total_revenue FROM clean GROUP BY 1, 2) GROUP BY 1)
SELECT coalesce(s.sale_date, g.sale_date) AS sale_date, s.rev AS silver_revenue, g.rev AS gold_revenue,
       coalesce(s.rev, 0) - coalesce(g.rev, 0) AS difference
FROM s FULL OUTER JOIN g ON s.sale_date IS NOT DISTINCT FROM g.sale_date
