SELECT
    log_id,
    table_name,
    log_time,
    COLUMNS(* EXCLUDE (log_id, table_name, log_time, order_time, order_sum, tips))::VARCHAR,
    order_time,
    COLUMNS(['order_sum', 'tips'])::VARCHAR
FROM usable_log
