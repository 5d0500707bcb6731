WITH numbered AS (
    SELECT
        model, delivery_point_id, product_id, date,
        row_number() OVER (PARTITION BY model ORDER BY delivery_point_id, product_id, date) - 1 AS row_position
    FROM model_rows
),
blocks AS (
    SELECT model, count(*) AS n, count(*) // 5 AS t, unnest([0, 1, 2, 3]) AS test_fold FROM model_rows GROUP BY model
)
SELECT numbered.*, test_fold
FROM numbered
LEFT JOIN blocks ON blocks.model = numbered.model
    AND row_position >= n - (4 - test_fold) * t AND row_position < n - (3 - test_fold) * t
