SELECT grain, restaurant_id, month_start, strings['name'] AS restaurant_name, deliveries, clients, revenue
FROM (
    SELECT
        ['month', 'restaurant', 'total'][1 + grouping(restaurant_id) + grouping(month_start)] AS grain,
        restaurant_id,
        month_start,
        count(*) AS deliveries,
        count(DISTINCT client.id) AS clients,
        sum(cost)::DECIMAL(18, 2) AS revenue
    FROM (
        SELECT restaurant.id AS restaurant_id, date_trunc('month', created)::DATE AS month_start, client, cost
        FROM valid_deliveries JOIN current_orders USING (order_id)
    )
    GROUP BY ROLLUP (restaurant_id, month_start)
)
LEFT JOIN current_documents ON collection_name = 'restaurants' AND doc_id = restaurant_id
