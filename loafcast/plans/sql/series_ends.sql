-- Each frequent series with all its sales and gaps, newest first.
SELECT
    delivery_point_id,
    product_id,
    max(date) AS last_deliv_date,
    (SELECT max(date) FROM prepare_daily_sales) AS as_of,
    list(sale ORDER BY date DESC) AS sales,
    list(gap ORDER BY date DESC) AS gaps
FROM (
    SELECT *, (date - lag(date) OVER series)::INT AS gap
    FROM prepare_daily_sales
    WINDOW series AS (PARTITION BY delivery_point_id, product_id ORDER BY date)
)
GROUP BY delivery_point_id, product_id
