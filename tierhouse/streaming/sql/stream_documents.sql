SELECT
    order_id,
    load_no,
    restaurant.id AS restaurant,
    client.id AS client,
    cost::VARCHAR AS cost,
    final_status,
    update_time,
    coalesce(len(ordered_dish), 0) AS dish_rows,
    coalesce(len(statuses), 0) AS status_rows
FROM order_versions
