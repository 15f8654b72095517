WITH
group_lines AS (
    SELECT * FROM chat_groups WHERE id IS NOT NULL
),
states AS (
    SELECT 's_person_info' AS name, line_no, id, [name, born::VARCHAR, country, phone, e_mail] AS state FROM person_lines
    UNION ALL SELECT 's_group_info', line_no, id, [group_name] FROM group_lines
    UNION ALL SELECT 's_chat_info', line_no, msg_id, [text_message, msg_from::VARCHAR, msg_to::VARCHAR] FROM message_lines
),
stored (table_name, line_no, id, other) AS (
    SELECT 'h_people', min(line_no), id, NULL::BIGINT FROM person_lines GROUP BY id
    UNION ALL SELECT 'h_groups', min(line_no), id, NULL FROM group_lines GROUP BY id
    UNION ALL SELECT 'h_chats', min(line_no), msg_id, NULL FROM message_lines GROUP BY msg_id
    UNION ALL SELECT 'l_groups', min(line_no), msg_id, msg_group_id FROM message_lines
        WHERE msg_group_id IS NOT NULL GROUP BY msg_id, msg_group_id
    UNION ALL SELECT 'l_chat_owners', min(line_no), id, owner_id FROM group_lines
        WHERE owner_id IS NOT NULL GROUP BY id, owner_id
    UNION ALL SELECT 'l_person_chat', min(line_no), msg_id, arg_min(msg_from, line_no) FROM message_lines
        WHERE msg_from IS NOT NULL GROUP BY msg_id, sent
    UNION ALL SELECT name, line_no, id, NULL FROM states
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY name, id ORDER BY line_no)
)
SELECT table_name, line_no, sha256(id::VARCHAR) AS hub_key, sha256(other::VARCHAR) AS linked_key FROM stored
