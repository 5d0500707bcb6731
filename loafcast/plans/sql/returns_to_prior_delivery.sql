WITH spans AS (
    SELECT *, least(date + 7, lead(date) OVER series - 1) AS last_return_date
    FROM prepare_daily_sales
    WINDOW series AS (PARTITION BY delivery_point_id, product_id ORDER BY date)
),
charged AS (
    SELECT
        spans.delivery_point_id,
        spans.product_id,
        spans.date,
        spans.deliveries,
        coalesce(sum(quantity) FILTER (line.date = spans.date), 0) AS same_day_returns,
        coalesce(sum(quantity) FILTER (line.date > spans.date), 0) AS later_returns
    FROM spans
    LEFT JOIN kept_lines AS line ON kind = 'return'
        AND line.delivery_point_id = spans.delivery_point_id AND line.product_id = spans.product_id
        AND line.date BETWEEN spans.date AND last_return_date
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN same_day_returns + later_returns < 1 THEN 0 ELSE same_day_returns + later_returns END AS returns,
    CASE WHEN returns >= deliveries THEN deliveries ELSE deliveries - returns END AS sold
FROM charged
