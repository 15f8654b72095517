WITH
exported AS (
    SELECT
        body,
        body ->> '/_id/$oid' AS order_id,
        CASE WHEN json_type(body, '/client/id/$oid') = 'VARCHAR' THEN body ->> '/client/id/$oid' END AS client_id,
        CASE WHEN json_type(body, '/restaurant/id/$oid') = 'VARCHAR' THEN body ->> '/restaurant/id/$oid' END
            AS restaurant_id
    FROM (SELECT line_no, try_cast(doc AS JSON) AS body FROM order_exports)
    WHERE json_type(body, '/_id/$oid') = 'VARCHAR'
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY try_cast(regexp_extract(body -> '/update_time/$date/$numberLong', '^"(-?\d+)"$', 1) AS BIGINT)
            DESC NULLS LAST, line_no DESC
    ) = 1
),
names AS (
    SELECT collection_name, doc_id, strings['name'] AS name FROM current_documents
)
SELECT
    order_id,
    client_id,
    (SELECT name FROM names WHERE collection_name = 'clients' AND doc_id = client_id) AS client_name,
    restaurant_id,
    (SELECT name FROM names WHERE collection_name = 'restaurants' AND doc_id = restaurant_id) AS restaurant_name,
    epoch_ms(try_cast(regexp_extract(body -> '/order_date/$date/$numberLong', '^"(-?\d+)"$', 1) AS BIGINT))
        AS order_date,
    CASE WHEN json_type(body, '/final_status') = 'VARCHAR' THEN body ->> '/final_status' END AS final_status,
    CASE
        WHEN json_type(body, '/cost') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN try_cast(regexp_extract(body, '"cost"\s*:\s*([-+.\deE]+)', 1) AS DECIMAL(18, 2))
    END AS cost,
    coalesce(json_array_length(body, '/ordered_dish'), 0)::BIGINT AS dish_rows,
    coalesce(json_array_length(body, '/statuses'), 0)::BIGINT AS status_rows,
    (SELECT count(*) FROM valid_deliveries WHERE valid_deliveries.order_id = exported.order_id) AS facts
FROM exported
