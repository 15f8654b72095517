SELECT delivery_id, order_id, min(api_delivery.load_no) AS delivery_load, min(order_versions.load_no) AS order_load
FROM api_delivery JOIN order_versions USING (order_id)
WHERE delivery_id IS NOT NULL
GROUP BY ALL
