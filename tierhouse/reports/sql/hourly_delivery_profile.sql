SELECT
    isodow(created)::INTEGER AS iso_weekday,
    hour(created)::INTEGER AS hour,
    count(*) AS deliveries,
    count(DISTINCT deliveryman_id) AS couriers,
    sum(epoch_us(delivered) - epoch_us(created)) FILTER (delivered >= created) / 1e6 / 60
        / count(*) FILTER (delivered >= created) AS mean_minutes,
    (sum(rating) * 1000 // nullif(count(rating), 0) * 0.001)::DECIMAL(12, 2) AS mean_rating
FROM valid_deliveries
GROUP BY ALL
