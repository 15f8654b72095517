SELECT record_no, 'creation_year' AS rule_name, load_no, delivery_id FROM delivery_records WHERE year(created) <= 2022
UNION ALL SELECT record_no, 'rating_range', load_no, delivery_id FROM delivery_records WHERE rating < 1 OR rating > 10
UNION ALL SELECT record_no, 'time_order', load_no, delivery_id FROM delivery_records WHERE delivered < created
