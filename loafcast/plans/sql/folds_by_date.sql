WITH models AS (
    SELECT model, list(DISTINCT date ORDER BY date) AS dates, count(DISTINCT date) AS n, n // 5 AS t
    FROM model_rows
    GROUP BY model
),
blocks AS (
    SELECT model, fold, dates[n - (4 - fold) * t + 1] AS test_from, dates[n - (3 - fold) * t] AS test_to
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS fold FROM models WHERE n >= 5)
)
SELECT
    model, fold, test_from, test_to,
    count(*) FILTER (date < test_from) AS train_rows,
    count(*) FILTER (date BETWEEN test_from AND test_to) AS test_rows
FROM blocks
JOIN model_rows USING (model)
GROUP BY ALL
