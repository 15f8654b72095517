-- Every column but the row image, whose spelling is free.
WITH loads AS (
    SELECT load_no, lag(load_no) OVER (ORDER BY load_no) AS load_before FROM api_delivery GROUP BY load_no
)
SELECT
    later.load_no,
    later.delivery_id,
    CASE WHEN earlier.delivery_id IS NULL THEN 'insert' ELSE 'update' END AS change_kind,
    CASE WHEN earlier.delivery_id IS NULL THEN 0 ELSE list_sum([
        later.order_id IS DISTINCT FROM earlier.order_id,
        later.order_date_created IS DISTINCT FROM earlier.order_date_created,
        later.deliveryman_id IS DISTINCT FROM earlier.deliveryman_id,
        later.delivery_address IS DISTINCT FROM earlier.delivery_address,
        later.delivery_time IS DISTINCT FROM earlier.delivery_time,
        later.rating IS DISTINCT FROM earlier.rating,
        later.tips IS DISTINCT FROM earlier.tips
    ]::INTEGER[]) END::INTEGER AS changed_fields
FROM snapshot_deliveries AS later
JOIN loads USING (load_no)
LEFT JOIN snapshot_deliveries AS earlier ON earlier.load_no = load_before AND earlier.delivery_id = later.delivery_id
WHERE change_kind = 'insert' OR changed_fields > 0
