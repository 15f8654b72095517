SELECT deliveryman_id, count(*) AS peak_deliveries, instant AS peak_time
FROM (SELECT DISTINCT deliveryman_id, created AS instant FROM valid_deliveries)
JOIN valid_deliveries USING (deliveryman_id)
WHERE created <= instant AND instant < delivered
GROUP BY deliveryman_id, instant
QUALIFY row_number() OVER (PARTITION BY deliveryman_id ORDER BY count(*) DESC, instant) = 1
