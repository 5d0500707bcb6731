SELECT
    delivery_point_id,
    product_id,
    max(date) AS last_deliv_date,
    list(date ORDER BY date DESC)[:31] AS recent_dates,
    list(delivered ORDER BY date DESC)[:31] AS recent_deliveries,
    list(gap ORDER BY date DESC)[:least(count(*) - 1, 30)] AS recent_gaps
FROM (
    SELECT delivery_point_id, product_id, date, sum(quantity) AS delivered, (date - lag(date) OVER series)::INT AS gap
    FROM kept_lines
    WHERE kind = 'delivery'
    GROUP BY delivery_point_id, product_id, date
    WINDOW series AS (PARTITION BY delivery_point_id, product_id ORDER BY date)
)
GROUP BY delivery_point_id, product_id
