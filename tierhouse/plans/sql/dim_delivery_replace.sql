SELECT
    delivery_id,
    delivery_address,
    delivered AS delivery_time,
    created AS order_date_created,
    rating::VARCHAR AS rating,
    tips::VARCHAR AS tips
FROM valid_deliveries
