SELECT
    delivery_point_id,
    product_id,
    date,
    deliveries,
    median(deliveries) OVER (series ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS usual_quantity,
    deliveries / usual_quantity AS times_usual
FROM prepare_daily_sales
WINDOW series AS (PARTITION BY delivery_point_id, product_id ORDER BY date)
QUALIFY usual_quantity > 0 AND deliveries >= 5 * usual_quantity
