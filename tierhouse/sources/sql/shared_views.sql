-- The cleaned views of the raw tables that the queries' defining statements build on.
WITH
time_texts AS (
    SELECT unnest([order_date_created, delivery_time]) AS text FROM api_delivery
    UNION SELECT unnest(flatten([[entry.time, entry.order_date] FOR entry IN statuses])) FROM order_docs
    UNION SELECT unnest([registration_date, date_of_birthday]) FROM chat_people
    UNION SELECT created_date FROM chat_groups
    UNION SELECT msg_time FROM chat_messages
),
readable_times AS (
    SELECT text, try_cast(left(text, 26) AS TIMESTAMP) AS instant
    FROM time_texts
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?)?')
        AND year(instant) >= 1
),
current_orders AS (
    SELECT * FROM order_docs
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC NULLS LAST, load_no DESC) = 1
),
order_versions AS (
    SELECT DISTINCT ON (order_id, load_no) * FROM order_docs
),
order_marks AS (
    SELECT
        load_no,
        load_no = min(load_no) OVER () AS is_first,
        greatest(
            max(max(update_time)) OVER (ORDER BY load_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            TIMESTAMP '2010-04-22 10:07:02'
        ) AS mark
    FROM order_docs
    GROUP BY load_no
),
staged_versions AS (
    SELECT order_versions.* FROM order_versions JOIN order_marks USING (load_no) WHERE is_first OR update_time > mark
),
staged_orders AS (
    SELECT * FROM staged_versions QUALIFY load_no = max(load_no) OVER (PARTITION BY order_id)
),
order_lines AS (
    SELECT order_id, generate_subscripts(ordered_dish, 1) - 1 AS pos, unnest(ordered_dish) AS line FROM current_orders
),
status_entries AS (
    SELECT order_id, pos, entry.status, coalesce(entry.time, entry.order_date) AS time_text, instant AS status_time
    FROM (SELECT order_id, generate_subscripts(statuses, 1) - 1 AS pos, unnest(statuses) AS entry FROM current_orders)
    LEFT JOIN readable_times ON text = coalesce(entry.time, entry.order_date)
),
delivery_records AS (
    SELECT
        api_delivery.*,
        creation.instant AS created,
        arrival.instant AS delivered,
        coalesce(year(created) > 2022 AND delivered IS NOT NULL, false) AS is_valid
    FROM api_delivery
    LEFT JOIN readable_times AS creation ON creation.text = order_date_created
    LEFT JOIN readable_times AS arrival ON arrival.text = delivery_time
),
snapshot_deliveries AS (
    SELECT * FROM delivery_records
    WHERE delivery_id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY load_no, delivery_id)
),
newest_deliveries AS (
    SELECT * FROM snapshot_deliveries WHERE load_no = (SELECT max(load_no) FROM api_delivery)
),
valid_deliveries AS (
    SELECT * FROM newest_deliveries WHERE is_valid
),
couriers AS (
    SELECT deliveryman_id, name FROM api_deliveryman
    WHERE deliveryman_id IS NOT NULL AND load_no = (SELECT max(load_no) FROM api_deliveryman)
    QUALIFY record_no = max(record_no) OVER (PARTITION BY deliveryman_id)
),
-- The deliveries that are paid for, under each way of loading them.
paid_deliveries AS (
    SELECT 'full' AS basis, deliveryman_id, delivered, cost, rating, tips
    FROM valid_deliveries JOIN current_orders USING (order_id) SEMI JOIN couriers USING (deliveryman_id)
    UNION ALL
    SELECT 'incremental', deliveryman_id, delivered, cost, rating, tips
    FROM valid_deliveries JOIN staged_orders USING (order_id) SEMI JOIN couriers USING (deliveryman_id)
    UNION ALL
    SELECT 'second load', deliveryman_id, delivered, cost, rating, tips
    FROM snapshot_deliveries
    JOIN (
        SELECT order_id, cost FROM order_docs WHERE load_no <= 2
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC NULLS LAST, load_no DESC) = 1
    ) USING (order_id)
    WHERE is_valid
        AND load_no = (SELECT max(load_no) FROM api_delivery WHERE load_no <= 2)
        AND deliveryman_id IN (
            SELECT deliveryman_id FROM api_deliveryman
            WHERE load_no = (SELECT max(load_no) FROM api_deliveryman WHERE load_no <= 2)
        )
    UNION ALL
    SELECT 'streamed', deliveryman_id, delivered, cost, rating, tips
    FROM (SELECT * FROM snapshot_deliveries QUALIFY load_no = max(load_no) OVER (PARTITION BY delivery_id))
    JOIN current_orders USING (order_id)
    WHERE is_valid AND deliveryman_id IS NOT NULL
),
statements AS (
    SELECT
        basis,
        deliveryman_id,
        name AS deliveryman_name,
        year(delivered)::SMALLINT AS year,
        month(delivered)::SMALLINT AS month,
        count(*) AS orders_amount,
        sum(cost)::DECIMAL(18, 2) AS orders_total_cost,
        (sum(rating) * 1000 // nullif(count(rating), 0) * 0.001)::DECIMAL(12, 2) AS rating,
        (sum(cost) * 0.5)::DECIMAL(18, 2) AS company_commission,
        CASE
            WHEN sum(cost) IS NULL THEN NULL
            WHEN avg(rating) < 8 THEN greatest(sum(cost) * 0.05, 400)
            WHEN avg(rating) >= 10 THEN least(sum(cost) * 0.10, 1000)
            ELSE sum(cost) * 0.05
        END::DECIMAL(18, 2) AS deliveryman_order_income,
        sum(tips)::DECIMAL(18, 2) AS tips
    FROM paid_deliveries LEFT JOIN couriers USING (deliveryman_id)
    GROUP BY ALL
),
export_lines AS (
    SELECT
        line_no,
        load_no,
        collection_name,
        body,
        CASE WHEN json_type(body, '/_id/$oid') = 'VARCHAR' THEN body ->> '/_id/$oid' END AS doc_id,
        epoch_ms(try_cast(regexp_extract(body -> '/update_time/$date/$numberLong', '^"(-?\d+)"$', 1) AS BIGINT))
            AS update_time,
        map_from_entries([
            (key, body ->> ('/' || key)) FOR key IN json_keys(body) IF json_type(body, '/' || key) = 'VARCHAR'
        ]) AS strings,
        CASE WHEN json_type(body, '/menu') = 'ARRAY' THEN json_extract(body, '$.menu[*]') END AS menu
    FROM (SELECT *, try_cast(doc AS JSON) AS body FROM doc_exports)
),
readable_lines AS (
    SELECT * FROM export_lines WHERE doc_id IS NOT NULL
),
current_documents AS (
    SELECT * FROM readable_lines
    QUALIFY row_number() OVER (
        PARTITION BY collection_name, doc_id ORDER BY update_time DESC NULLS LAST, line_no DESC
    ) = 1
),
menu_items AS (
    SELECT
        line_no,
        pos,
        CASE WHEN json_type(item, '/_id/$oid') = 'VARCHAR' THEN item ->> '/_id/$oid' END AS dish_id,
        CASE WHEN json_type(item, '/name') = 'VARCHAR' THEN item ->> '/name' END AS name,
        CASE
            WHEN json_type(item, '/price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN try_cast(item ->> '/price' AS DECIMAL(18, 2))
        END AS price,
        CASE WHEN json_type(item, '/dish_category') = 'VARCHAR' THEN item ->> '/dish_category' END AS dish_category
    FROM (SELECT line_no, generate_subscripts(menu, 1) - 1 AS pos, unnest(menu) AS item FROM readable_lines)
),
logged_columns AS (
    SELECT table_name, unnest(names) AS name
    FROM (VALUES
        ('category', ['category_id', 'name', 'bonus_percent', 'min_payment']),
        ('client', ['client_id', 'bonus_balance', 'category_id']),
        ('dish', ['dish_id', 'name', 'price']),
        ('payment', [
            'payment_id', 'client_id', 'dish_id', 'dish_amount', 'order_id', 'order_time', 'order_sum', 'tips'
        ])
    ) AS layout (table_name, names)
),
log_cells AS (
    SELECT
        log_id,
        table_name,
        log_time,
        name,
        json_type(try_cast(payload AS JSON), '/' || name) AS kind,
        try_cast(payload AS JSON) ->> ('/' || name) AS written,
        CASE
            WHEN kind = 'VARCHAR' AND name = 'name' THEN written
            WHEN kind = 'VARCHAR' AND name = 'order_time'
                AND regexp_full_match(written, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?)?')
                THEN try_cast(left(written, 26) AS TIMESTAMP)::VARCHAR
            WHEN kind NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR name IN ('name', 'order_time') THEN NULL
            WHEN kind = 'DOUBLE' AND (name = 'dish_amount' OR ends_with(name, '_id')) THEN NULL
            WHEN name = 'dish_amount' THEN try_cast(written AS INTEGER)::VARCHAR
            WHEN ends_with(name, '_id') THEN try_cast(written AS BIGINT)::VARCHAR
            WHEN try_cast(written AS DECIMAL(10, 2)) = try_cast(written AS DECIMAL(38, 20))
                THEN try_cast(written AS DECIMAL(10, 2))::VARCHAR
        END AS text
    FROM change_log JOIN logged_columns USING (table_name)
),
log_images AS (
    SELECT log_id, table_name, log_time, map_from_entries(list((name, text))) AS image
    FROM log_cells
    GROUP BY ALL
    HAVING bool_and(text IS NOT NULL OR coalesce(kind = 'NULL' AND name <> table_name || '_id', false))
),
usable_log AS (
    SELECT
        log_id,
        table_name,
        log_time,
        image['category_id']::BIGINT AS category_id,
        image['name'] AS name,
        image['bonus_percent']::DECIMAL(10, 2) AS bonus_percent,
        image['min_payment']::DECIMAL(10, 2) AS min_payment,
        image['client_id']::BIGINT AS client_id,
        image['bonus_balance']::DECIMAL(10, 2) AS bonus_balance,
        image['dish_id']::BIGINT AS dish_id,
        image['price']::DECIMAL(10, 2) AS price,
        image['payment_id']::BIGINT AS payment_id,
        image['dish_amount']::INTEGER AS dish_amount,
        image['order_id']::BIGINT AS order_id,
        image['order_time']::TIMESTAMP AS order_time,
        image['order_sum']::DECIMAL(10, 2) AS order_sum,
        image['tips']::DECIMAL(10, 2) AS tips
    FROM log_images
),
loyalty_rows AS (
    SELECT 'category' AS table_name, category_id AS row_id, * FROM src_category
    UNION ALL BY NAME SELECT 'client' AS table_name, client_id AS row_id, * FROM src_client
    UNION ALL BY NAME SELECT 'dish' AS table_name, dish_id AS row_id, * FROM src_dish
    UNION ALL BY NAME SELECT 'payment' AS table_name, payment_id AS row_id, * FROM src_payment
),
person_lines AS (
    SELECT chat_people.*, instant::DATE AS born
    FROM chat_people LEFT JOIN readable_times ON text = date_of_birthday
    WHERE id IS NOT NULL
),
people AS (
    SELECT * FROM person_lines QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
),
age_groups AS (
    SELECT id, report_year, coalesce(low || '-' || high, '61+') AS age_group
    FROM (SELECT id, born, unnest([2024, 2027]) AS report_year FROM people)
    LEFT JOIN (VALUES (0, 17), (18, 25), (26, 35), (36, 45), (46, 60)) AS bands (low, high)
        ON report_year - year(born) BETWEEN low AND high
),
listed_groups AS (
    SELECT chat_groups.*, instant AS created
    FROM chat_groups LEFT JOIN readable_times ON text = created_date
    WHERE id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
),
message_lines AS (
    SELECT chat_messages.*, instant AS sent
    FROM chat_messages LEFT JOIN readable_times ON text = msg_time
    WHERE msg_id IS NOT NULL
),
current_messages AS (
    SELECT * FROM message_lines QUALIFY line_no = max(line_no) OVER (PARTITION BY msg_id)
),
busiest_groups AS (
    SELECT msg_group_id, sha256(msg_group_id::VARCHAR) AS hk_group_id, count(*) AS messages
    FROM current_messages
    WHERE msg_group_id IS NOT NULL
    GROUP BY ALL
    ORDER BY messages DESC, hk_group_id
    LIMIT 5
)
