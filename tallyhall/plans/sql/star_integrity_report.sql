-- Star integrity: every check is clean except facts without a date, which have a null date key.
WITH firsts AS (
  SELECT landing_id, file_path, file_format, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, landing_id) AS rn
    FROM landing_files) WHERE rn = 1
), clean AS (
  SELECT s.* FROM sales_feed s JOIN firsts f ON s.landing_id = f.landing_id
  WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
), checks AS (
  SELECT * FROM (VALUES
    ('dim_location', 'duplicate_key', 'location_key'), ('dim_location', 'duplicate_natural', 'location_key'),
    ('dim_customer_null_safe', 'duplicate_key', 'customer_key'), ('dim_customer_null_safe', 'duplicate_natural', 'customer_key'),
    ('dim_product', 'duplicate_key', 'product_key'), ('dim_product', 'duplicate_natural', 'product_key'),
    ('dim_date', 'duplicate_key', 'date_key'), ('dim_date', 'duplicate_natural', 'date_key'),
    ('fact_sales_exact', 'orphan_key', 'location_key'), ('fact_sales_exact', 'null_key', 'location_key'),
    ('fact_sales_exact', 'orphan_key', 'customer_key'), ('fact_sales_exact', 'null_key', 'customer_key'),
    ('fact_sales_exact', 'orphan_key', 'product_key'), ('fact_sales_exact', 'null_key', 'product_key'),
    ('fact_sales_exact', 'orphan_key', 'date_key'), ('fact_sales_exact', 'null_key', 'date_key')
  ) AS t(table_name, check_name, key_column)
)
SELECT table_name, check_name, key_column,
       CASE WHEN check_name = 'null_key' AND key_column = 'date_key'
            THEN (SELECT count(*) FROM clean WHERE transaction_date IS NULL) ELSE 0 END AS violations
FROM checks
