SELECT
    kind,
    date_trunc('month', loaded_at)::DATE AS load_month,
    CASE
        WHEN NOT complete THEN 'missing_field'
        WHEN status IS NULL THEN 'unknown_product'
        WHEN status IN ('conflicting', 'incomplete') THEN status || '_product'
        WHEN status = 'other_category' THEN status
        WHEN day IS NULL THEN 'bad_date'
        ELSE 'kept'
    END AS outcome,
    count(*) AS line_count,
    coalesce(sum(quantity) FILTER (isfinite(quantity)), 0) AS quantity
FROM booked_lines
LEFT JOIN catalog_codes USING (product_id)
GROUP BY ALL
