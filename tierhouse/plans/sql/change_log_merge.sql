SELECT payment_id, client_id, dish_id, dish_amount, order_id, order_time, order_sum, tips, log_id
FROM usable_log
WHERE table_name = 'payment'
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY log_time DESC, log_id DESC) = 1
