SELECT order_id, pos::INTEGER AS pos, line.id AS dish_id, line.name, line.price, line.quantity FROM order_lines
