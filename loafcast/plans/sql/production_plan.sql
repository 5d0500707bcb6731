SELECT
    predicted_date_avoiding_holidays AS delivery_date,
    product_id,
    name AS product_name,
    category AS category_description,
    count(*) FILTER (idle_days IS NULL) AS points,
    coalesce(sum(quantity_predictions) FILTER (idle_days IS NULL AND quantity_predictions > 0), 0) AS quantity,
    count(idle_days) AS dormant_points,
    coalesce(sum(quantity_predictions) FILTER (idle_days > 0 AND quantity_predictions > 0), 0) AS dormant_quantity
FROM baseline_forecast
LEFT JOIN dormant_series USING (delivery_point_id, product_id)
JOIN catalog_codes USING (product_id)
GROUP BY ALL
