SELECT
    (row_number() OVER (ORDER BY messages DESC, hk_group_id))::INTEGER AS place,
    msg_group_id AS group_id,
    hk_group_id,
    group_name AS title,
    messages,
    senders
FROM busiest_groups
JOIN (SELECT msg_group_id, count(DISTINCT msg_from) AS senders FROM current_messages GROUP BY ALL) USING (msg_group_id)
LEFT JOIN listed_groups ON id = msg_group_id
