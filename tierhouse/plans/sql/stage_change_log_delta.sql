SELECT
    log_id,
    table_name,
    log_time,
    CASE WHEN log_time <= TIMESTAMP '2024-12-20' THEN 1 ELSE 2 END AS batch_no,
    COLUMNS(* EXCLUDE (log_id, table_name, log_time, order_time, order_sum, tips))::VARCHAR,
    order_time,
    COLUMNS(['order_sum', 'tips'])::VARCHAR
FROM usable_log
WHERE log_time > TIMESTAMP '2024-12-05'
