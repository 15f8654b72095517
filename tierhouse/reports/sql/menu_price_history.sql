WITH
menus AS (
    SELECT line_no, doc_id, update_time FROM readable_lines
    WHERE collection_name = 'restaurants' AND update_time IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY doc_id, update_time)
),
listed AS (
    SELECT * FROM menus JOIN menu_items USING (line_no)
    WHERE dish_id IS NOT NULL
    QUALIFY pos = min(pos) OVER (PARTITION BY line_no, dish_id)
),
states AS (
    SELECT doc_id, dish_id, update_time, price, pos IS NOT NULL AS is_listed
    FROM menus
    JOIN (SELECT DISTINCT doc_id, dish_id FROM listed) USING (doc_id)
    LEFT JOIN listed USING (doc_id, dish_id, update_time)
),
changes AS (
    SELECT * FROM states
    WINDOW timeline AS (PARTITION BY doc_id, dish_id ORDER BY update_time)
    QUALIFY is_listed IS DISTINCT FROM lag(is_listed) OVER timeline OR price IS DISTINCT FROM lag(price) OVER timeline
)
SELECT
    doc_id AS restaurant_id,
    dish_id,
    (count_if(is_listed) OVER periods)::INTEGER AS version,
    price,
    update_time AS valid_from,
    lead(update_time) OVER periods AS valid_to
FROM changes
WINDOW periods AS (PARTITION BY doc_id, dish_id ORDER BY update_time)
QUALIFY is_listed
