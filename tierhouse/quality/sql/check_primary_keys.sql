WITH snapshot AS (SELECT * FROM api_delivery WHERE load_no = (SELECT max(load_no) FROM api_delivery))
SELECT *, count(*) AS row_count
FROM (
    SELECT 'chat_people' AS table_name, 'id' AS column_name, id::VARCHAR AS key_value FROM chat_people
    UNION ALL SELECT 'chat_groups', 'id', id::VARCHAR FROM chat_groups
    UNION ALL SELECT 'chat_messages', 'msg_id', msg_id::VARCHAR FROM chat_messages
    UNION ALL SELECT 'order_docs', 'order_id', order_id FROM order_docs
    UNION ALL SELECT 'api_delivery', 'delivery_id', delivery_id FROM snapshot
    UNION ALL SELECT 'api_delivery', 'order_id', order_id FROM snapshot
    UNION ALL SELECT 'api_deliveryman', 'deliveryman_id', deliveryman_id FROM api_deliveryman
        WHERE load_no = (SELECT max(load_no) FROM api_deliveryman)
)
GROUP BY ALL
HAVING key_value IS NULL OR count(*) > 1
