-- Per sale day: clean rows and revenue of exactly-once ingestion against a refresh of latest versions.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, landing_id) AS rf,
            row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, landing_id DESC) AS rl
  FROM landing_files
), inc AS (
  SELECT CAST(transaction_date AS DATE) AS sale_date, count(*) AS n, sum(total_amount) AS rev
  FROM sales_feed s JOIN ranked r ON s.landing_id = r.landing_id AND r.rf = 1
  WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1
), ref AS (
  SELECT CAST(transaction_date AS DATE) AS sale_date, count(*) AS n, sum(total_amount) AS rev
  FROM sales_feed s JOIN ranked r ON s.landing_id = r.landing_id AND r.rl = 1
  WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1
)
SELECT coalesce(inc.sale_date, ref.sale_date) AS sale_date, coalesce(inc.n, 0) AS incremental_rows,
       coalesce(ref.n, 0) AS refresh_rows, inc.rev AS incremental_revenue, ref.rev AS refresh_revenue
FROM inc FULL OUTER JOIN ref ON inc.sale_date IS NOT DISTINCT FROM ref.sale_date
WHERE coalesce(inc.n, 0) <> coalesce(ref.n, 0) OR inc.rev IS DISTINCT FROM ref.rev
