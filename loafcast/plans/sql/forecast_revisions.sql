SELECT
    later.as_of,
    later.product_id,
    count(*) AS forecasts,
    count(*) FILTER (later.quantity_predictions <> earlier.quantity_predictions) AS revised,
    sum(greatest(later.quantity_predictions - earlier.quantity_predictions, 0)) AS raised_by,
    sum(greatest(earlier.quantity_predictions - later.quantity_predictions, 0)) AS lowered_by,
    100 * (raised_by + lowered_by) / nullif(sum(abs(earlier.quantity_predictions)), 0) AS churn_percent
FROM publish_forecast_table AS later
ASOF JOIN publish_forecast_table AS earlier
    ON earlier.delivery_point_id = later.delivery_point_id AND earlier.product_id = later.product_id
    AND earlier.as_of < later.as_of
GROUP BY later.as_of, later.product_id
