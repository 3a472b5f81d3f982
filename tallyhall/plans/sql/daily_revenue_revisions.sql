-- Every change of a day's revenue from one published version of daily gold to the next.
WITH firsts AS (
  SELECT landing_id, file_path, file_format, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, landing_id) AS rn
    FROM landing_files) WHERE rn = 1
), ingested AS (
  SELECT s.* EXCLUDE (landing_id), f.landing_id, f.file_path, f.file_format, f.landed_at
  FROM sales_feed s JOIN firsts f ON s.landing_id = f.landing_id
), clean AS (
  SELECT * FROM ingested WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
), versions AS (
  SELECT t.refresh_id, t.finished_at, r.started_at FROM table_refreshes t JOIN ingest_runs r ON r.run_id = t.run_id
  WHERE t.table_name = 'daily_sales_gold' AND t.finished_at IS NOT NULL
), figures AS (
  SELECT d.sale_date, v.refresh_id, v.finished_at,
         coalesce(sum(d.revenue) FILTER (d.landed_at <= v.started_at), 0) AS revenue
  FROM versions v CROSS JOIN (
    SELECT CAST(transaction_date AS DATE) AS sale_date, landed_at, sum(total_amount) AS revenue FROM clean GROUP BY 1, 2) d
  GROUP BY 1, 2, 3
), changes AS (
  SELECT *, revenue - lag(revenue, 1, 0) OVER (PARTITION BY sale_date ORDER BY finished_at, refresh_id) AS revenue_change FROM figures
)
SELECT sale_date, refresh_id, finished_at AS published_at, revenue, revenue_change FROM changes WHERE revenue_change <> 0
