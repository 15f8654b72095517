SELECT
    listed_groups.id AS group_id,
    group_name AS title,
    people.name AS owner_name,
    count(msg_id) AS messages,
    count(DISTINCT msg_from) AS senders,
    count(*) FILTER (msg_from = owner_id) AS owner_messages,
    min(sent) AS first_message,
    max(sent) AS last_message
FROM listed_groups
LEFT JOIN people ON people.id = owner_id
LEFT JOIN current_messages ON msg_group_id = listed_groups.id
GROUP BY ALL
