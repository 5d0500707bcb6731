SELECT
    delivery_point_id,
    product_id,
    count(*) AS demand_days,
    (max(date) - min(date)) / (demand_days - 1) AS mean_interval,
    var_pop(sale_without_increase) / avg(sale_without_increase) ** 2 AS squared_variation,
    CASE WHEN mean_interval < 1.32e0
        THEN if(squared_variation < 0.49e0, 'smooth', 'erratic')
        ELSE if(squared_variation < 0.49e0, 'intermittent', 'lumpy')
    END AS demand_class
FROM prepare_daily_sales
WHERE sale_without_increase > 0
GROUP BY delivery_point_id, product_id
HAVING demand_days >= 2
