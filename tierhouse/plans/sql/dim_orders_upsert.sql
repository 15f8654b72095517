SELECT order_id, COLUMNS(['payed_by_bonuses', 'cost', 'payment', 'bonus_for_visit'])::VARCHAR, final_status
FROM current_orders
