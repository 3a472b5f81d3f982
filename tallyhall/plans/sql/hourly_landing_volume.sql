-- Landings and rows per landing hour.
WITH n AS (SELECT landing_id, count(*) AS c FROM sales_feed GROUP BY 1),
l AS (SELECT lf.*, coalesce(n.c, 0) AS rows FROM landing_files lf LEFT JOIN n USING (landing_id))
SELECT date_trunc('hour', landed_at) AS landing_hour, count(*) AS files,
       count(*) FILTER (WHERE file_format = 'csv') AS csv_files, count(*) FILTER (WHERE file_format = 'json') AS json_files,
       CAST(sum(rows) AS BIGINT) AS row_count, count(*) FILTER (WHERE rows = 0) AS empty_files
FROM l GROUP BY 1
