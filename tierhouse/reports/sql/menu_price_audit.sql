WITH menus_in_force AS (
    SELECT order_id, line_no
    FROM current_orders
    LEFT JOIN readable_lines AS version
        ON collection_name = 'restaurants' AND doc_id = restaurant.id AND version.update_time <= order_date
    WHERE restaurant.id IS NOT NULL AND order_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version.update_time DESC, line_no DESC) = 1
)
SELECT
    order_id,
    order_lines.pos::INTEGER AS pos,
    line.id AS dish_id,
    line.price AS paid_price,
    item.price AS menu_price,
    CASE
        WHEN menus_in_force.line_no IS NULL THEN 'no_menu'
        WHEN item.pos IS NULL THEN 'not_on_menu'
        WHEN item.price IS NULL THEN 'no_price'
        WHEN item.price <> line.price THEN 'price_differs'
    END AS problem
FROM menus_in_force
JOIN order_lines USING (order_id)
LEFT JOIN (SELECT * FROM menu_items QUALIFY pos = min(pos) OVER (PARTITION BY line_no, dish_id)) AS item
    ON item.line_no = menus_in_force.line_no AND item.dish_id = line.id
WHERE line.id IS NOT NULL AND line.price IS NOT NULL AND problem IS NOT NULL
