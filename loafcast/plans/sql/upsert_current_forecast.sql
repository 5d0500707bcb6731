SELECT
    delivery_point_id,
    product_id,
    as_of,
    quantity_predictions,
    predicted_delivery_date,
    predicted_date_avoiding_holidays,
    count(*) OVER in_order AS runs,
    lag(quantity_predictions) OVER in_order AS previous_quantity,
    as_of < max(as_of) OVER () AS stale
FROM publish_forecast_table
WINDOW in_order AS (PARTITION BY delivery_point_id, product_id ORDER BY as_of)
QUALIFY lead(as_of) OVER in_order IS NULL
