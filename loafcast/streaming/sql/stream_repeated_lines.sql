SELECT
    customer_id, delivery_point_id, date, product_id, quantity,
    count(*) AS copies,
    min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at,
    quantity * (copies - 1) AS excess_quantity
FROM valid_lines
WHERE kind = 'delivery'
GROUP BY customer_id, delivery_point_id, date, product_id, quantity
HAVING copies > 1
