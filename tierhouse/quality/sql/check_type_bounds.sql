WITH cells AS (
    SELECT 'chat_people' AS table_name, line_no AS row_no, column_name, text
    FROM chat_people
    UNPIVOT (text FOR column_name IN (name, country, phone, e_mail, registration_date, date_of_birthday))
    UNION ALL
    SELECT 'chat_groups', line_no, column_name, text
    FROM chat_groups UNPIVOT (text FOR column_name IN (group_name, created_date))
    UNION ALL
    SELECT 'chat_messages', line_no, column_name, text
    FROM chat_messages UNPIVOT (text FOR column_name IN (text_message, msg_time))
    UNION ALL
    SELECT 'api_delivery', record_no, column_name, text
    FROM api_delivery UNPIVOT (text FOR column_name IN (order_date_created, delivery_time))
)
SELECT table_name, row_no, column_name, 'bad_time' AS problem
FROM cells ANTI JOIN readable_times USING (text)
WHERE regexp_matches(column_name, 'date|time')
UNION ALL
SELECT table_name, row_no, column_name, 'too_long'
FROM cells
WHERE NOT regexp_matches(column_name, 'date|time') AND length(text) > if(column_name = 'phone', 20, 255)
UNION ALL
SELECT 'api_delivery', record_no, 'tips', 'overflow' FROM api_delivery WHERE abs(tips) >= 100000000
