-- First landings whose rows repeat, as a multiset, an earlier first landing.
WITH firsts AS (
  SELECT landing_id, file_path, file_format, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, landing_id) AS rn
    FROM landing_files) WHERE rn = 1
), content AS (
  SELECT f.landing_id, f.file_path, f.landed_at, count(*) AS row_count,
         string_agg(to_json(struct_pack(s.transaction_id, s.transaction_date, s.customer_name, s.email, s.delivery_address,
             s.city, s.state, s.zip_code, s.product_id, s.product_name, s.category, s.price, s.quantity, s.discount,
             s.total_amount, s.payment_method))::VARCHAR, chr(10) ORDER BY to_json(struct_pack(s.transaction_id, s.transaction_date,
             s.customer_name, s.email, s.delivery_address, s.city, s.state, s.zip_code, s.product_id, s.product_name, s.category,
             s.price, s.quantity, s.discount, s.total_amount, s.payment_method))::VARCHAR) AS body
  FROM firsts f JOIN sales_feed s ON s.landing_id = f.landing_id GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, first_value(landing_id) OVER w AS original_landing_id, first_value(file_path) OVER w AS original_file_path
  FROM content WINDOW w AS (PARTITION BY body ORDER BY landed_at, landing_id)
)
SELECT landing_id, file_path, original_landing_id, original_file_path, row_count
FROM ranked WHERE landing_id <> original_landing_id
