SELECT
    msg_group_id AS group_id,
    sent::DATE AS activity_date,
    count(DISTINCT msg_id) AS messages,
    count(DISTINCT msg_from) AS senders
FROM message_lines
WHERE msg_group_id IS NOT NULL AND sent IS NOT NULL
GROUP BY ALL
