SELECT
    table_name,
    [TIMESTAMP '2024-12-05', TIMESTAMP '2024-12-20', TIMESTAMP '2025-01-10'][load_no] AS inserted_at,
    load_no < (SELECT max(load_no) FROM order_docs) AS flag,
    sum(size)::BIGINT AS staged_rows
FROM (
    SELECT
        load_no,
        unnest(['orders', 'orders.ordered_dish', 'orders.statuses']) AS table_name,
        unnest([1, len(ordered_dish), len(statuses)]) AS size
    FROM staged_versions
)
GROUP BY table_name, load_no
HAVING sum(size) > 0
