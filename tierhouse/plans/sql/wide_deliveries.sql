SELECT
    delivery_id,
    order_id,
    cost,
    final_status,
    dense_time.date_id,
    created AS ordered_at,
    client.id AS client_id,
    clients.strings['name'] AS client_name,
    restaurant.id AS restaurant_id,
    restaurants.strings['name'] AS restaurant_name,
    deliveryman_id,
    couriers.name AS deliveryman_name,
    delivered AS delivery_time,
    rating,
    tips
FROM valid_deliveries
JOIN current_orders USING (order_id)
JOIN (SELECT DISTINCT created, dense_rank() OVER (ORDER BY created) AS date_id FROM valid_deliveries) AS dense_time
    USING (created)
LEFT JOIN couriers USING (deliveryman_id)
LEFT JOIN current_documents AS clients ON clients.collection_name = 'clients' AND clients.doc_id = client.id
LEFT JOIN current_documents AS restaurants
    ON restaurants.collection_name = 'restaurants' AND restaurants.doc_id = restaurant.id
