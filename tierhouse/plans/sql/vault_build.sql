SELECT
    sha256(msg_id::VARCHAR) AS hk_msg_id,
    msg_id::VARCHAR AS msg_id,
    sent AS msg_time,
    text_message AS text_msg,
    msg_from::VARCHAR AS msg_from,
    msg_to::VARCHAR AS msg_to,
    'sent' AS status,
    sha256(msg_id || chr(31) || msg_group_id) AS hk_l_group_id,
    sha256(msg_group_id::VARCHAR) AS hk_group_id,
    CASE WHEN msg_from IS NOT NULL THEN sha256(
        msg_id || chr(31) || coalesce(regexp_replace(strftime(sent, '%Y-%m-%d %H:%M:%S.%f'), '\.0+$', ''), 'None')
    ) END AS hk_l_person_chat,
    sha256(msg_from::VARCHAR) AS hk_person_id,
    'source_system' AS source
FROM current_messages
