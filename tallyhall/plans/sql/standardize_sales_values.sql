-- Clean sales in which every text value has its most frequent spelling.
WITH firsts AS (
  SELECT landing_id, file_path, file_format, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, landing_id) AS rn
    FROM landing_files) WHERE rn = 1
), ingested AS (
  SELECT s.* EXCLUDE (landing_id), f.landing_id, f.file_path, f.file_format, f.landed_at
  FROM sales_feed s JOIN firsts f ON s.landing_id = f.landing_id
), clean AS (
  SELECT * FROM ingested WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
), trimmed AS (
  SELECT * REPLACE (regexp_replace(transaction_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS transaction_id, regexp_replace(customer_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS customer_name, regexp_replace(email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS email, regexp_replace(delivery_address, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS delivery_address, regexp_replace(city, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS city, regexp_replace(state, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS state, regexp_replace(product_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS product_id, regexp_replace(product_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS product_name, regexp_replace(category, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS category, regexp_replace(payment_method, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS payment_method, regexp_replace(zip_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS zip_code) FROM clean
), transaction_id_usual AS (
  SELECT lower(transaction_id) AS value, transaction_id AS usual FROM trimmed WHERE transaction_id IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY lower(transaction_id) ORDER BY count(*) DESC, transaction_id) = 1
), customer_name_usual AS (
  SELECT lower(customer_name) AS value, customer_name AS usual FROM trimmed WHERE customer_name IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY lower(customer_name) ORDER BY count(*) DESC, customer_name) = 1
), email_usual AS (
  SELECT lower(email) AS value, email AS usual FROM trimmed WHERE email IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY lower(email) ORDER BY count(*) DESC, email) = 1
), delivery_address_usual AS (
  SELECT lower(delivery_address) AS value, delivery_address AS usual FROM trimmed WHERE delivery_address IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY lower(delivery_address) ORDER BY count(*) DESC, delivery_address) = 1
), city_usual AS (
  SELECT lower(city) AS value, city AS usual FROM trimmed WHERE city IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY lower(city) ORDER BY count(*) DESC, city) = 1
), state_usual AS (
  SELECT lower(state) AS value, state AS usual FROM trimmed WHERE state IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY lower(state) ORDER BY count(*) DESC, state) = 1
), product_id_usual AS (
  SELECT lower(product_id) AS value, product_id AS usual FROM trimmed WHERE product_id IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY lower(product_id) ORDER BY count(*) DESC, product_id) = 1
), product_name_usual AS (
  SELECT lower(product_name) AS value, product_name AS usual FROM trimmed WHERE product_name IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY lower(product_name) ORDER BY count(*) DESC, product_name) = 1
), category_usual AS (
  SELECT lower(category) AS value, category AS usual FROM trimmed WHERE category IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY lower(category) ORDER BY count(*) DESC, category) = 1
), payment_method_usual AS (
  SELECT lower(payment_method) AS value, payment_method AS usual FROM trimmed WHERE payment_method IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY lower(payment_method) ORDER BY count(*) DESC, payment_method) = 1
)
SELECT transaction_id_usual.usual AS transaction_id, t.transaction_date, customer_name_usual.usual AS customer_name, email_usual.usual AS email, delivery_address_usual.usual AS delivery_address, city_usual.usual AS city, state_usual.usual AS state, CASE WHEN regexp_full_match(t.zip_code, '[0-9]{1,4}') THEN lpad(t.zip_code, 5, '0') ELSE t.zip_code END AS zip_code, product_id_usual.usual AS product_id, product_name_usual.usual AS product_name, category_usual.usual AS category, t.price, t.quantity, t.discount, t.total_amount, payment_method_usual.usual AS payment_method
FROM trimmed t
LEFT JOIN transaction_id_usual ON transaction_id_usual.value = lower(t.transaction_id)
LEFT JOIN customer_name_usual ON customer_name_usual.value = lower(t.customer_name)
LEFT JOIN email_usual ON email_usual.value = lower(t.email)
LEFT JOIN delivery_address_usual ON delivery_address_usual.value = lower(t.delivery_address)
LEFT JOIN city_usual ON city_usual.value = lower(t.city)
LEFT JOIN state_usual ON state_usual.value = lower(t.state)
LEFT JOIN product_id_usual ON product_id_usual.value = lower(t.product_id)
LEFT JOIN product_name_usual ON product_name_usual.value = lower(t.product_name)
LEFT JOIN category_usual ON category_usual.value = lower(t.category)
LEFT JOIN payment_method_usual ON payment_method_usual.value = lower(t.payment_method)
