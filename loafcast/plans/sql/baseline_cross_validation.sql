WITH tested AS (
    SELECT *, avg(label) FILTER (date < test_from) OVER (PARTITION BY model, fold) AS training_mean
    FROM folds_by_date
    JOIN model_rows USING (model)
    QUALIFY date BETWEEN test_from AND test_to
)
SELECT model, fold, predictor, test_rows, avg(abs(label - prediction)) AS mae
FROM (
    SELECT
        *,
        unnest(['last', 'rolling_mean', 'training_mean']) AS predictor,
        unnest([previous, rolling_mean, training_mean]) AS prediction
    FROM tested
)
GROUP BY ALL
