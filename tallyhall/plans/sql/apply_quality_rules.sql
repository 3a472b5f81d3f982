-- Rows passing the drop rule, with the warn rules they fail (shipped rule set).
WITH firsts AS (
  SELECT landing_id, file_path, file_format, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, landing_id) AS rn
    FROM landing_files) WHERE rn = 1
), ingested AS (
  SELECT s.* EXCLUDE (landing_id), f.landing_id, f.file_path, f.file_format, f.landed_at
  FROM sales_feed s JOIN firsts f ON s.landing_id = f.landing_id
), clean AS (
  SELECT * FROM ingested WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
), flagged AS (SELECT *, coalesce(transaction_id IS NOT NULL AND product_id IS NOT NULL, false) AS ok_valid_transaction,
    coalesce(quantity > 0, false) AS ok_positive_quantity,
    coalesce(total_amount >= 0, false) AS ok_non_negative_amount,
    coalesce(payment_method IN ('card', 'wallet', 'cash', 'gift_card'), false) AS ok_known_payment_method,
    coalesce(transaction_date IS NOT NULL, false) AS ok_has_transaction_date,
    coalesce(total_amount = price * quantity - discount, false) AS ok_amount_adds_up FROM ingested)
SELECT transaction_id, transaction_date, customer_name, email, delivery_address, city, state, zip_code, product_id, product_name, category, price, quantity, discount, total_amount, payment_method, file_path AS filesource,
       list_filter([CASE WHEN NOT ok_amount_adds_up THEN 'amount_adds_up' END,
                    CASE WHEN NOT ok_has_transaction_date THEN 'has_transaction_date' END,
                    CASE WHEN NOT ok_known_payment_method THEN 'known_payment_method' END,
                    CASE WHEN NOT ok_non_negative_amount THEN 'non_negative_amount' END,
                    CASE WHEN NOT ok_positive_quantity THEN 'positive_quantity' END], lambda x: x IS NOT NULL) AS warnings
FROM flagged WHERE ok_valid_transaction
