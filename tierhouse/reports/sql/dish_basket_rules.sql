WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY dish) AS support
    FROM (SELECT DISTINCT order_id, line.id AS dish FROM order_lines WHERE line.id IS NOT NULL)
)
SELECT
    one.dish AS dish_id,
    another.dish AS with_dish_id,
    count(*) AS baskets,
    count(*) / one.support AS confidence,
    count(*) / one.support * (SELECT count(DISTINCT order_id) FROM held) / another.support AS lift
FROM held AS one JOIN held AS another ON one.order_id = another.order_id AND one.dish <> another.dish
GROUP BY one.dish, another.dish, one.support, another.support
HAVING count(*) >= 3
