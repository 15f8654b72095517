SELECT
    from_status,
    to_status,
    count(*) AS transitions,
    avg(seconds) AS mean_seconds,
    list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
    max(seconds) AS max_seconds
FROM (
    SELECT
        status AS from_status,
        lead(status) OVER history AS to_status,
        (epoch_us(lead(status_time) OVER history) - epoch_us(status_time)) // 1000000 AS seconds
    FROM status_entries
    WHERE status IS NOT NULL AND status_time IS NOT NULL
    WINDOW history AS (PARTITION BY order_id ORDER BY status_time, pos DESC)
)
WHERE to_status IS NOT NULL
GROUP BY ALL
