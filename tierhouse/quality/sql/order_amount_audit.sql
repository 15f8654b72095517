WITH line_totals AS (
    SELECT
        order_id,
        CASE WHEN count(line.price + line.quantity) = count(*) THEN sum(line.price::DECIMAL(28, 2) * line.quantity) END
            AS lines_total
    FROM order_lines
    GROUP BY ALL
    UNION ALL
    SELECT order_id, 0 FROM current_orders WHERE len(ordered_dish) = 0
)
SELECT
    restaurant.id AS restaurant_id,
    count(*) AS orders,
    count(*) FILTER (cost <> lines_total) AS unlike_lines,
    sum(cost - lines_total)::DECIMAL(18, 2) AS cost_above_lines,
    count(*) FILTER (cost <> payment + payed_by_bonuses) AS unlike_payments,
    sum(cost - payment - payed_by_bonuses)::DECIMAL(18, 2) AS cost_unpaid
FROM current_orders LEFT JOIN line_totals USING (order_id)
GROUP BY ALL
