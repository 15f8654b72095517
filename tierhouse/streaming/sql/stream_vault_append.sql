SELECT DISTINCT
    sha256(msg_id || chr(31) || msg_group_id) AS hk_l_group_id,
    sha256(msg_id::VARCHAR) AS hk_msg_id,
    sha256(msg_group_id::VARCHAR) AS hk_group_id,
    'source_system' AS source
FROM message_lines
WHERE msg_group_id IS NOT NULL
