SELECT
    date_trunc('month', order_time)::DATE AS month_start,
    src_category.category_id,
    name AS category_name,
    count(*) AS payments,
    count(DISTINCT order_id) AS bills,
    count(DISTINCT client_id) AS clients,
    sum(order_sum)::DECIMAL(18, 2) AS revenue,
    sum(tips)::DECIMAL(18, 2) AS tips
FROM src_payment
LEFT JOIN src_client USING (client_id)
LEFT JOIN src_category ON src_category.category_id = src_client.category_id
GROUP BY ALL
