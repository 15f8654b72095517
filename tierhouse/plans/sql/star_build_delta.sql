-- Every column but the two surrogate ids.
SELECT
    delivery_id,
    client.id AS client_id,
    restaurant.id AS restaurant_id,
    deliveryman_id,
    delivery.order_id,
    created AS valid_from,
    NULL::TIMESTAMP AS valid_to,
    min(delivery.load_no) OVER (PARTITION BY delivery_id) AS first_load
FROM snapshot_deliveries AS delivery
JOIN order_versions AS known ON known.order_id = delivery.order_id AND known.load_no <= delivery.load_no
WHERE is_valid
QUALIFY row_number() OVER (
    PARTITION BY delivery_id ORDER BY delivery.load_no DESC, update_time DESC NULLS LAST, known.load_no DESC
) = 1
