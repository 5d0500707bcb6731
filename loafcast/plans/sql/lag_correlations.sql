SELECT
    product_id,
    lag_no::INT AS lag_no,
    count(*) AS pairs,
    CASE WHEN count(DISTINCT sale) > 1 AND count(DISTINCT lagged) > 1 THEN corr(sale, lagged) END AS correlation
FROM (
    SELECT product_id, sale, unnest(sales) AS lagged, generate_subscripts(sales, 1) AS lag_no
    FROM series_past
    WHERE row_no > 30
)
GROUP BY product_id, lag_no
