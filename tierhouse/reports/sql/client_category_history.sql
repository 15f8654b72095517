WITH
instants AS (
    SELECT * FROM usable_log
    WHERE table_name = 'client'
    QUALIFY log_id = max(log_id) OVER (PARTITION BY client_id, log_time)
),
starts AS (
    SELECT * FROM instants
    WINDOW timeline AS (PARTITION BY client_id ORDER BY log_time)
    QUALIFY row_number() OVER timeline = 1 OR category_id IS DISTINCT FROM lag(category_id) OVER timeline
)
SELECT
    client_id,
    (row_number() OVER periods)::INTEGER AS version,
    category_id,
    log_time AS valid_from,
    lead(log_time) OVER periods AS valid_to
FROM starts
WINDOW periods AS (PARTITION BY client_id ORDER BY log_time)
