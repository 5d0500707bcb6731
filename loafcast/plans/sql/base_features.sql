SELECT
    sales.*,
    (date - lag(date) OVER series)::INT AS days_until_next_date,
    points.code AS point_code,
    products.code AS product_code,
    day_of_week,
    month,
    quarter,
    seasons.code AS season,
    week_in_month,
    (date IN (SELECT date FROM holiday_calendar))::INT AS holidays
FROM prepare_daily_sales AS sales
JOIN every_day USING (date)
JOIN label_dictionaries AS points ON points.dimension = 'point' AND points.label = delivery_point_id
JOIN label_dictionaries AS products ON products.dimension = 'product' AND products.label = product_id
JOIN label_dictionaries AS seasons ON seasons.dimension = 'season' AND seasons.label = season_name
WINDOW series AS (PARTITION BY delivery_point_id, product_id ORDER BY date)
