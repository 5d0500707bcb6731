SELECT
    forecast.* EXCLUDE (predicted_delivery_date),
    date AS actual_date,
    sale_without_increase AS actual_sold,
    quantity_predictions - actual_sold AS quantity_error,
    (predicted_date_avoiding_holidays - date)::INT AS date_error_days
FROM publish_forecast_table AS forecast
ASOF LEFT JOIN net_days AS actual
    ON actual.delivery_point_id = forecast.delivery_point_id AND actual.product_id = forecast.product_id
    AND date > as_of
