SELECT
    'orders' AS collection_name,
    order_id AS doc_id,
    update_time,
    NULL AS name,
    restaurant.id AS restaurant,
    client.id AS client,
    coalesce(len(ordered_dish), 0) + coalesce(len(statuses), 0) AS child_rows
FROM current_orders
UNION ALL
SELECT
    collection_name,
    doc_id,
    update_time,
    strings['name'],
    NULL,
    NULL,
    coalesce(CASE WHEN collection_name = 'restaurants' THEN len(menu) END, 0)
FROM current_documents
WHERE collection_name IN ('clients', 'restaurants')
