-- Per landing day and rule: rows and failures (shipped rule set).
WITH firsts AS (
  SELECT landing_id, file_path, file_format, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, landing_id) AS rn
    FROM landing_files) WHERE rn = 1
), ingested AS (
  SELECT s.* EXCLUDE (landing_id), f.landing_id, f.file_path, f.file_format, f.landed_at
  FROM sales_feed s JOIN firsts f ON s.landing_id = f.landing_id
), clean AS (
  SELECT * FROM ingested WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
), flagged AS (SELECT *, CAST(landed_at AS DATE) AS landing_date, coalesce(transaction_id IS NOT NULL AND product_id IS NOT NULL, false) AS ok_valid_transaction,
    coalesce(quantity > 0, false) AS ok_positive_quantity,
    coalesce(total_amount >= 0, false) AS ok_non_negative_amount,
    coalesce(payment_method IN ('card', 'wallet', 'cash', 'gift_card'), false) AS ok_known_payment_method,
    coalesce(transaction_date IS NOT NULL, false) AS ok_has_transaction_date,
    coalesce(total_amount = price * quantity - discount, false) AS ok_amount_adds_up FROM ingested),
long AS (
  SELECT landing_date, 'valid_transaction' AS rule_name, ok_valid_transaction AS ok FROM flagged
  UNION ALL SELECT landing_date, 'positive_quantity', ok_positive_quantity FROM flagged
  UNION ALL SELECT landing_date, 'non_negative_amount', ok_non_negative_amount FROM flagged
  UNION ALL SELECT landing_date, 'known_payment_method', ok_known_payment_method FROM flagged
  UNION ALL SELECT landing_date, 'has_transaction_date', ok_has_transaction_date FROM flagged
  UNION ALL SELECT landing_date, 'amount_adds_up', ok_amount_adds_up FROM flagged
)
SELECT landing_date, rule_name, count(*) AS total_rows, count(*) FILTER (WHERE NOT ok) AS failed_rows,
       100.0 * count(*) FILTER (WHERE NOT ok) / count(*) AS fail_pct
FROM long GROUP BY 1, 2
