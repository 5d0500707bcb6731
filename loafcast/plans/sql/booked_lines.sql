-- Every delivery and return line, with its parsed day and whether it has all five fields.
SELECT
    *,
    CASE WHEN regexp_matches(date, '^(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}($|[ T])')
        THEN TRY_CAST(date[:10] AS DATE) END AS day,
    coalesce(
        customer_id NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN')
        AND delivery_point_id NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN')
        AND product_id NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN')
        AND date NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN')
        AND isfinite(quantity),
        false
    ) AS complete
FROM (
    SELECT 'delivery' AS kind, * FROM deliveries
    UNION ALL BY NAME
    SELECT 'return' AS kind, * FROM product_returns
)
