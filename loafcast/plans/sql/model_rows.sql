-- The training rows of both models, each with its label and the labels before it.
SELECT
    'quantity' AS model, delivery_point_id, product_id, date,
    sale AS label, sales[1] AS previous, list_avg(sales[:7]) AS rolling_mean
FROM series_past
WHERE row_no > 30
UNION ALL
SELECT 'gap', delivery_point_id, product_id, date, days_until_next_date, gaps[1], list_avg(gaps[:20])
FROM series_past
WHERE row_no > 31
