WITH routes AS (
    SELECT
        delivery_point_id,
        product_id,
        list_sort(list_distinct(list((isodow(date) - 1)::INT ORDER BY date DESC)[:31])) AS route_days
    FROM prepare_daily_sales
    GROUP BY delivery_point_id, product_id
)
SELECT delivery_point_id, product_id, predicted_date_avoiding_holidays, route_days, min(day) AS next_route_date
FROM (SELECT *, predicted_date_avoiding_holidays + unnest([0, 1, 2, 3, 4, 5, 6]) AS day FROM baseline_forecast)
ANTI JOIN dormant_series USING (delivery_point_id, product_id)
JOIN routes USING (delivery_point_id, product_id)
WHERE list_contains(route_days, isodow(day) - 1)
GROUP BY delivery_point_id, product_id, predicted_date_avoiding_holidays, route_days
HAVING next_route_date > predicted_date_avoiding_holidays
