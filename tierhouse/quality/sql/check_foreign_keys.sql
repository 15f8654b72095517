SELECT table_name, column_name, sha256(missing::VARCHAR) AS missing_key, count(*) AS orphan_rows
FROM (
    SELECT 'l_groups' AS table_name, 'hk_group_id' AS column_name, msg_group_id AS missing
    FROM current_messages ANTI JOIN listed_groups ON id = msg_group_id
    UNION ALL
    SELECT 'l_person_chat', 'hk_person_id', msg_from FROM current_messages ANTI JOIN people ON id = msg_from
    UNION ALL
    SELECT 'l_chat_owners', 'hk_person_id', owner_id FROM listed_groups ANTI JOIN people ON people.id = owner_id
)
WHERE missing IS NOT NULL
GROUP BY ALL
