SELECT
    delivery_point_id,
    product_id,
    count(*) AS line_count,
    count(DISTINCT date) AS delivery_dates,
    min(date) AS first_date,
    max(date) AS last_date,
    sum(quantity) AS delivered,
    nullif(max(gap), 0)::INT AS longest_gap,
    delivery_dates > 60 AS frequent
FROM (
    SELECT *, date - lag(date) OVER series AS gap
    FROM kept_lines
    WHERE kind = 'delivery'
    WINDOW series AS (PARTITION BY delivery_point_id, product_id ORDER BY date)
)
GROUP BY delivery_point_id, product_id
