WITH
candidates AS (
    SELECT
        load_no,
        delivery_id IS NULL OR count(*) OVER same_id > 1 OR NOT is_valid AS is_bad,
        delivery_id IS NOT NULL AND record_no = max(record_no) OVER same_id AND is_valid AS is_kept
    FROM delivery_records
    WINDOW same_id AS (PARTITION BY load_no, delivery_id)
),
attempts AS (
    SELECT load_no, 'raw' AS attempt, count(*) AS candidate_rows, count(*) FILTER (is_bad) AS bad_rows
    FROM candidates GROUP BY load_no
    UNION ALL
    SELECT load_no, 'cleaned', count(*) FILTER (is_kept), 0 FROM candidates GROUP BY load_no
)
SELECT
    *,
    bad_rows = 0 AS published,
    coalesce(
        last_value(CASE WHEN bad_rows = 0 THEN candidate_rows END IGNORE NULLS) OVER (ORDER BY load_no, attempt DESC), 0
    ) AS visible_rows
FROM attempts
