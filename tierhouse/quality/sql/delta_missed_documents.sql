SELECT
    order_id,
    CASE WHEN staged.load_no IS NULL THEN 'never_staged' ELSE 'outdated' END AS problem,
    newest.load_no AS full_load_no,
    newest.cost AS full_cost,
    staged.load_no AS staged_load_no,
    staged.cost AS staged_cost
FROM current_orders AS newest LEFT JOIN staged_orders AS staged USING (order_id)
WHERE staged.load_no IS NULL
    OR newest.update_time IS DISTINCT FROM staged.update_time
    OR newest.cost IS DISTINCT FROM staged.cost
    OR newest.final_status IS DISTINCT FROM staged.final_status
