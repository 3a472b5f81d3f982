-- Landings whose header differs from the standard order.
WITH std AS (SELECT ['transaction_id', 'transaction_date', 'customer_name', 'email', 'delivery_address', 'city', 'state',
                     'zip_code', 'product_id', 'product_name', 'category', 'price', 'quantity', 'discount',
                     'total_amount', 'payment_method'] AS s)
SELECT landing_id, file_path, file_format,
       list_sort(list_filter(s, lambda x: NOT list_contains(column_order, x))) AS missing_columns,
       list_sort(list_filter(column_order, lambda x: NOT list_contains(s, x))) AS extra_columns,
       list_filter(column_order, lambda x: list_contains(s, x)) <> list_filter(s, lambda x: list_contains(column_order, x)) AS reordered
FROM landing_files, std WHERE column_order <> s
