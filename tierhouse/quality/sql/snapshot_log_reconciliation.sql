WITH
actual AS (
    SELECT table_name, row_id, row(*COLUMNS(* EXCLUDE (table_name, row_id))) AS content FROM loyalty_rows
),
images AS (
    SELECT
        table_name,
        coalesce(payment_id, client_id, dish_id, category_id) AS row_id,
        log_id,
        row(*COLUMNS(* EXCLUDE (log_id, table_name, log_time))) AS image
    FROM usable_log
    QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY log_time DESC, log_id DESC) = 1
)
SELECT
    table_name,
    row_id,
    CASE WHEN log_id IS NULL THEN 'not_logged' WHEN content IS NULL THEN 'deleted' ELSE 'differs' END AS problem,
    log_id
FROM actual FULL JOIN images USING (table_name, row_id)
WHERE content IS DISTINCT FROM image
