SELECT
    order_id,
    row_number() OVER (ORDER BY order_id) AS ordinal,
    restaurant.id AS restaurant,
    client.id AS client,
    CASE WHEN ordered_dish IS NOT NULL THEN ordinal::VARCHAR END AS ordered_dish,
    CASE WHEN statuses IS NOT NULL THEN ordinal::VARCHAR END AS statuses,
    order_date,
    update_time
FROM current_orders
