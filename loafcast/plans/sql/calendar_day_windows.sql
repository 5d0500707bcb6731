WITH days AS (
    SELECT delivery_point_id, product_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM prepare_daily_sales
    GROUP BY delivery_point_id, product_id
),
filled AS (
    SELECT days.*, sale IS NOT NULL AS has_delivery, coalesce(sale_without_increase, 0) AS sold
    FROM days
    LEFT JOIN prepare_daily_sales USING (delivery_point_id, product_id, date)
)
SELECT
    *,
    (date - max(date) FILTER (has_delivery) OVER series)::INT AS days_since_delivery,
    sum(sold) OVER (series ROWS 6 PRECEDING) AS sold_7_days,
    sum(sold) OVER (series ROWS 27 PRECEDING) AS sold_28_days
FROM filled
WINDOW series AS (PARTITION BY delivery_point_id, product_id ORDER BY date)
