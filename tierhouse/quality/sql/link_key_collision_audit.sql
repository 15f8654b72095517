SELECT link_name, old_key, count(*) AS link_rows, min(id) AS first_id
FROM (
    SELECT 'l_groups' AS link_name, sha256(msg_id::VARCHAR || msg_group_id) AS old_key, msg_id AS id
    FROM current_messages
    UNION ALL
    SELECT 'l_chat_owners', sha256(owner_id::VARCHAR), id FROM listed_groups
)
WHERE old_key IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
