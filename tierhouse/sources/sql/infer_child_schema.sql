WITH
fields AS (
    SELECT collection_name, load_no, unnest(json_keys(body)) AS array_field, unnest(json_extract(body, '$.*')) AS field
    FROM readable_lines
),
array_elements AS (
    SELECT *, unnest(json_extract(field, '$[*]')) AS element FROM fields WHERE json_type(field) = 'ARRAY'
),
cells AS (
    SELECT *, unnest(json_keys(element)) AS column_name, unnest(json_type(element, '$.*')) AS kind
    FROM array_elements WHERE json_type(element) = 'OBJECT'
    UNION ALL
    SELECT *, 'value', json_type(element) FROM array_elements WHERE json_type(element) IS DISTINCT FROM 'OBJECT'
)
SELECT
    collection_name,
    array_field,
    column_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(coalesce(kind, 'NULL'))
    END AS json_type,
    count(*) AS elements,
    min(load_no) AS first_load
FROM cells
GROUP BY ALL
