SELECT client_id, bonus_balance, category_id, log_time, log_id, count(*) OVER (PARTITION BY client_id) AS changes
FROM usable_log
WHERE table_name = 'client'
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY log_time DESC, log_id DESC) = 1
