WITH
runs (run_no, run_time) AS (
    VALUES (1, TIMESTAMP '2024-12-05'), (2, TIMESTAMP '2024-12-20'), (3, TIMESTAMP '2025-01-10')
),
updates AS (
    SELECT 'orders' AS collection_name, load_no, update_time FROM order_docs
    UNION ALL SELECT collection_name, load_no, update_time FROM readable_lines
),
document_marks AS (
    SELECT source, run_no, greatest(max(update_time), TIMESTAMP '2010-04-22 10:07:02') AS mark
    FROM (SELECT unnest(['orders', 'clients', 'restaurants']) AS source, run_no FROM runs)
    LEFT JOIN updates ON collection_name = source AND load_no <= run_no
    GROUP BY ALL
)
SELECT source, run_no, max(log_time) AS mark
FROM (SELECT unnest(['category', 'client', 'dish', 'payment']) AS source, * FROM runs)
LEFT JOIN change_log ON table_name = source AND log_time <= run_time
GROUP BY ALL
UNION ALL SELECT * FROM document_marks
UNION ALL SELECT 'documents', run_no, date_trunc('second', max(mark)) FROM document_marks GROUP BY run_no
