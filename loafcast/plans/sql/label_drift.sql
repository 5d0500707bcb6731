WITH samples AS (
    SELECT
        product_id,
        measure,
        count(*) FILTER (date < DATE '2021-01-01') AS train_rows,
        count(*) FILTER (date >= DATE '2021-01-01') AS test_rows,
        list(value ORDER BY value) FILTER (date < DATE '2021-01-01') AS training
    FROM measured_values
    GROUP BY product_id, measure
    HAVING train_rows > 0 AND test_rows > 0
),
deciles AS (
    SELECT * EXCLUDE (training), [training[(j * train_rows + 9) // 10] FOR j IN range(1, 10)] AS edges FROM samples
),
shares AS (
    SELECT
        product_id,
        measure,
        train_rows,
        test_rows,
        greatest(count(*) FILTER (date < DATE '2021-01-01') / train_rows, 0.0001) AS p,
        greatest(count(*) FILTER (date >= DATE '2021-01-01') / test_rows, 0.0001) AS q
    FROM measured_values
    JOIN deciles USING (product_id, measure)
    GROUP BY product_id, measure, train_rows, test_rows, len([edge FOR edge IN edges IF edge < value])
)
SELECT product_id, measure, train_rows, test_rows, sum((q - p) * ln(q / p)) AS stability_index
FROM shares
GROUP BY ALL
