SELECT
    dimension,
    label,
    (row_number() OVER (PARTITION BY dimension ORDER BY known.code NULLS LAST, label) - 1)::INT AS code,
    known.code IS NULL AS is_new
FROM (
    SELECT 'point' AS dimension, delivery_point_id AS label FROM merge_feed_into_daily_sales
    UNION
    SELECT 'product', product_id FROM merge_feed_into_daily_sales
    UNION
    SELECT 'season', season_name FROM merge_feed_into_daily_sales JOIN every_day USING (date)
)
FULL JOIN label_dictionaries AS known USING (dimension, label)
