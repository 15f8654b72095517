SELECT table_name, row_key, column_name
FROM (
    SELECT
        'dim_orders' AS table_name,
        order_id AS row_key,
        unnest(['payed_by_bonuses', 'cost', 'payment', 'bonus_for_visit', 'final_status']) AS column_name,
        unnest(list_append([payed_by_bonuses, cost, payment, bonus_for_visit]::VARCHAR[], final_status)) AS cell
    FROM current_orders
    UNION ALL SELECT 'dim_delivery', delivery_id, 'delivery_address', delivery_address FROM valid_deliveries
    UNION ALL SELECT 'dim_deliveryman', deliveryman_id, 'name', name FROM couriers
    UNION ALL
    SELECT 'dim_' || collection_name, doc_id, name, strings[name]
    FROM current_documents
    JOIN (
        SELECT 'clients' AS collection_name, unnest(['name', 'phone', 'birthday', 'email', 'login', 'address']) AS name
        UNION ALL SELECT 'restaurants', unnest(['name', 'phone', 'email', 'founding_day'])
    ) USING (collection_name)
)
WHERE cell IS NULL
