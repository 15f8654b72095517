SELECT
    restaurant.id AS restaurant_id,
    (row_number() OVER (PARTITION BY restaurant.id ORDER BY sum(line.quantity) DESC, line.id))::INTEGER AS place,
    line.id AS dish_id,
    sum(line.quantity)::BIGINT AS quantity,
    count(DISTINCT order_id) AS orders,
    sum(line.price::DECIMAL(28, 2) * line.quantity)::DECIMAL(18, 2) AS revenue
FROM current_orders JOIN order_lines USING (order_id)
WHERE restaurant.id IS NOT NULL AND line.id IS NOT NULL AND line.quantity IS NOT NULL
GROUP BY restaurant.id, line.id
QUALIFY place <= 3
