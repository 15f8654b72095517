WITH
gaps AS (
    SELECT *, sent > lag(sent) OVER (PARTITION BY msg_group_id ORDER BY sent) + INTERVAL 30 MINUTE AS follows_gap
    FROM message_lines
    WHERE msg_group_id IS NOT NULL AND sent IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY msg_group_id ORDER BY sent) AS session_no FROM gaps
)
SELECT
    msg_group_id AS group_id,
    min(sent) AS session_start,
    max(sent) AS session_end,
    count(DISTINCT msg_id) AS messages
FROM numbered
GROUP BY msg_group_id, session_no
