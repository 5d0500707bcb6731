WITH newest AS (
    SELECT DISTINCT ON (model)
        model, tuned_at, max_depth, num_leaves, learning_rate, n_estimators, colsample_bytree, objective
    FROM stored_parameters
    WHERE COLUMNS(*) IS NOT NULL AND tuned_at <= TIMESTAMP '2022-01-01 06:00:00'
    ORDER BY tuned_at DESC
)
SELECT
    *,
    date_sub('day', tuned_at, TIMESTAMP '2022-01-01 06:00:00')::INT AS age_days,
    age_days IS NULL OR age_days >= 7 AS due
FROM (VALUES ('quantity'), ('gap')) AS models (model)
LEFT JOIN newest USING (model)
