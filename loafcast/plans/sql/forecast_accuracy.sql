SELECT
    as_of,
    product_id,
    count(*) AS forecasts,
    count(actual_date) AS matched,
    avg(abs(quantity_error)) AS quantity_mae,
    sum(greatest(quantity_error, 0)) AS surplus,
    sum(greatest(0 - quantity_error, 0)) AS shortage,
    avg(abs(date_error_days)) AS date_mae,
    avg((date_error_days = 0)::INT) AS on_day_share
FROM forecast_vs_actual
GROUP BY as_of, product_id
