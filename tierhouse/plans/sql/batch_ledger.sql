SELECT
    table_name,
    load_no,
    CASE load_no
        WHEN min(load_no) OVER (PARTITION BY table_name) THEN 'full'
        WHEN max(load_no) OVER (PARTITION BY table_name) THEN 'latest'
        ELSE 'catch_up'
    END AS consumed_by,
    count(*) AS rows_read
FROM (
    SELECT 'order_docs' AS table_name, load_no FROM order_docs
    UNION ALL SELECT 'doc_exports', load_no FROM doc_exports
    UNION ALL SELECT 'api_delivery', load_no FROM api_delivery
    UNION ALL SELECT 'api_deliveryman', load_no FROM api_deliveryman
)
GROUP BY table_name, load_no
