SELECT
    product_id,
    (isodow(date) - 1)::INT AS day_of_week,
    CASE
        WHEN date IN (SELECT date FROM holiday_calendar) THEN 'holiday'
        WHEN date + 1 IN (SELECT date FROM holiday_calendar) THEN 'eve'
        ELSE 'ordinary'
    END AS day_type,
    count(*) AS delivery_days,
    avg(sale_without_increase) AS mean_sold,
    avg(level) AS usual_sold,
    CASE WHEN usual_sold > 0 THEN mean_sold / usual_sold END AS demand_index
FROM (
    SELECT *, avg(sale_without_increase) OVER (PARTITION BY delivery_point_id, product_id) AS level
    FROM prepare_daily_sales
)
GROUP BY product_id, day_of_week, day_type
