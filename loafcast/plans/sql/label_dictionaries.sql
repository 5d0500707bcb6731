SELECT *, (row_number() OVER (PARTITION BY dimension ORDER BY label) - 1)::INT AS code
FROM (
    SELECT 'point' AS dimension, delivery_point_id AS label FROM prepare_daily_sales
    UNION
    SELECT 'product', product_id FROM prepare_daily_sales
    UNION
    SELECT 'season', season_name FROM prepare_daily_sales JOIN every_day USING (date)
)
