SELECT
    row_number() OVER (ORDER BY min(load_no), created) AS id,
    created AS time_mark,
    year(created)::SMALLINT AS year,
    month(created)::SMALLINT AS month,
    day(created)::SMALLINT AS day,
    strftime(created, '%H:%M:%S.%f') AS time_of_day,
    min(load_no) AS first_load
FROM snapshot_deliveries
WHERE is_valid
GROUP BY created
