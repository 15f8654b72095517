WITH versions AS (
    SELECT
        'orders' AS collection_name,
        order_id AS doc_id,
        load_no,
        update_time,
        coalesce(len(ordered_dish), 0) + coalesce(len(statuses), 0) AS child_rows
    FROM order_versions
    UNION ALL
    SELECT
        collection_name,
        doc_id,
        load_no,
        update_time,
        coalesce(CASE WHEN collection_name = 'restaurants' THEN len(menu) END, 0)
    FROM readable_lines
    WHERE collection_name IN ('clients', 'restaurants')
    QUALIFY row_number() OVER (
        PARTITION BY collection_name, doc_id, load_no ORDER BY update_time DESC NULLS LAST, line_no DESC
    ) = 1
)
SELECT * FROM versions
WINDOW earlier AS (PARTITION BY collection_name ORDER BY load_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 0
    OR update_time > greatest(max(update_time) OVER earlier, TIMESTAMP '2010-04-22 10:07:02')
