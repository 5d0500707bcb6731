SELECT
    as_of,
    delivery_point_id,
    count(*) AS products,
    concat('{', to_json(delivery_point_id), ':{', string_agg(entry, ',' ORDER BY product_id), '}}') AS document
FROM (
    SELECT *, concat(to_json(product_id), ':', json_object(
        'estimated delivery date', predicted_delivery_date,
        'estimated delivery date if the store is closed on holidays', predicted_date_avoiding_holidays,
        'estimated quantity', quantity_predictions
    )) AS entry
    FROM publish_forecast_table
)
GROUP BY as_of, delivery_point_id
