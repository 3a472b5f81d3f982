-- Later landings at an already landed path, with rows changed against the first.
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, landing_id) AS rn FROM landing_files),
f AS (SELECT file_path, landing_id AS first_landing_id FROM ranked WHERE rn = 1),
o AS (SELECT r.landing_id, r.file_path, r.landed_at, f.first_landing_id FROM ranked r JOIN f USING (file_path) WHERE rn > 1),
a AS (SELECT landing_id, transaction_id, transaction_date, customer_name, email, delivery_address, city, state, zip_code,
             product_id, product_name, category, price, quantity, discount, total_amount, payment_method, count(*) AS n
      FROM sales_feed GROUP BY ALL)
SELECT o.landing_id, o.file_path, o.landed_at, o.first_landing_id,
       (SELECT count(*) FROM sales_feed s WHERE s.landing_id = o.landing_id) AS row_count,
       (SELECT coalesce(sum(abs(coalesce(x.n, 0) - coalesce(y.n, 0))), 0)
        FROM (SELECT * EXCLUDE (landing_id) FROM a WHERE a.landing_id = o.landing_id) x
        FULL OUTER JOIN (SELECT * EXCLUDE (landing_id) FROM a WHERE a.landing_id = o.first_landing_id) y
        ON x.transaction_id IS NOT DISTINCT FROM y.transaction_id AND x.transaction_date IS NOT DISTINCT FROM y.transaction_date
       AND x.customer_name IS NOT DISTINCT FROM y.customer_name AND x.email IS NOT DISTINCT FROM y.email
       AND x.delivery_address IS NOT DISTINCT FROM y.delivery_address AND x.city IS NOT DISTINCT FROM y.city
       AND x.state IS NOT DISTINCT FROM y.state AND x.zip_code IS NOT DISTINCT FROM y.zip_code
       AND x.product_id IS NOT DISTINCT FROM y.product_id AND x.product_name IS NOT DISTINCT FROM y.product_name
       AND x.category IS NOT DISTINCT FROM y.category AND x.price IS NOT DISTINCT FROM y.price
       AND x.quantity IS NOT DISTINCT FROM y.quantity AND x.discount IS NOT DISTINCT FROM y.discount
       AND x.total_amount IS NOT DISTINCT FROM y.total_amount AND x.payment_method IS NOT DISTINCT FROM y.payment_method
       ) AS rows_changed
FROM o
