WITH
dishes AS (
    SELECT * FROM usable_log
    WHERE table_name = 'dish'
    QUALIFY log_id = max(log_id) OVER (PARTITION BY dish_id, log_time)
),
accounts AS (
    SELECT * FROM usable_log
    WHERE table_name = 'client'
    QUALIFY log_id = max(log_id) OVER (PARTITION BY client_id, log_time)
)
SELECT
    paid.payment_id,
    dishes.price,
    accounts.category_id,
    accounts.bonus_balance,
    (dishes.price::DECIMAL(21, 2) * paid.dish_amount)::DECIMAL(21, 2) AS list_total
FROM src_payment AS paid
ASOF LEFT JOIN dishes ON dishes.dish_id = paid.dish_id AND paid.order_time >= dishes.log_time
ASOF LEFT JOIN accounts ON accounts.client_id = paid.client_id AND paid.order_time >= accounts.log_time
