SELECT
    msg_group_id AS group_id,
    age_group,
    count(DISTINCT id) AS user_count,
    count(*) AS messages,
    count(DISTINCT id) / sum(count(DISTINCT id)) OVER (PARTITION BY msg_group_id) AS share
FROM current_messages JOIN age_groups ON id = msg_from
WHERE report_year = 2024 AND msg_group_id IS NOT NULL
GROUP BY msg_group_id, age_group
