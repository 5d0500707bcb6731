-- Each row of the base features, with the series' 30 earlier sales and gaps, newest first.
SELECT
    *,
    row_number() OVER series AS row_no,
    list_reverse(list(sale) OVER (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)) AS sales,
    list_reverse(list(days_until_next_date) OVER (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)) AS gaps
FROM base_features
WINDOW series AS (PARTITION BY delivery_point_id, product_id ORDER BY date)
