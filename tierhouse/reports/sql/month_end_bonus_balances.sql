WITH
entries AS (SELECT * FROM usable_log WHERE table_name = 'client'),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(log_time)), max(log_time), INTERVAL 1 MONTH)) AS first_day
    FROM entries
),
states AS (
    SELECT * FROM months JOIN entries ON log_time < first_day + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY first_day, client_id ORDER BY log_time DESC, log_id DESC) = 1
)
SELECT
    first_day::DATE AS month_start,
    category_id,
    count(*) AS clients,
    sum(bonus_balance)::DECIMAL(18, 2) AS total_balance
FROM states
GROUP BY ALL
