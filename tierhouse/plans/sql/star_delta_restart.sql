SELECT order_id, cost, final_status, staged_versions, dish_rows, status_rows, coalesce(facts, 0) AS facts
FROM staged_orders
JOIN (
    SELECT
        order_id,
        count(*) AS staged_versions,
        coalesce(sum(len(ordered_dish)), 0)::BIGINT AS dish_rows,
        coalesce(sum(len(statuses)), 0)::BIGINT AS status_rows
    FROM staged_versions
    GROUP BY ALL
) USING (order_id)
LEFT JOIN (SELECT order_id, count(*) AS facts FROM valid_deliveries GROUP BY ALL) USING (order_id)
