WITH marked AS (
    SELECT *, coalesce(date - lag(date) OVER series > 14, true) AS opens_spell
    FROM kept_lines
    WHERE kind = 'delivery'
    WINDOW series AS (PARTITION BY delivery_point_id, product_id ORDER BY date)
)
SELECT
    delivery_point_id, product_id, first_date,
    max(date) AS last_date, count(*) AS line_count, sum(quantity) AS delivered
FROM (
    SELECT *, max(date) FILTER (opens_spell) OVER series AS first_date
    FROM marked
    WINDOW series AS (PARTITION BY delivery_point_id, product_id ORDER BY date)
)
GROUP BY ALL
