SELECT
    delivery_point_id,
    product_id,
    count(*) AS demand_days,
    list_reduce(list(sale ORDER BY date), lambda level, x: 0.1e0 * x + 0.9e0 * level) AS smoothed_size,
    list_reduce(list(gap ORDER BY date)[2:], lambda level, x: 0.1e0 * x + 0.9e0 * level) AS smoothed_interval,
    smoothed_size / smoothed_interval AS daily_demand
FROM (
    SELECT *, (date - lag(date) OVER series)::DOUBLE AS gap
    FROM prepare_daily_sales
    WHERE sale > 0
    WINDOW series AS (PARTITION BY delivery_point_id, product_id ORDER BY date)
)
GROUP BY delivery_point_id, product_id
HAVING demand_days >= 2
