SELECT
    product_id, date, category_description,
    count(*) AS line_count, sum(quantity) AS delivered, max(loaded_at) AS last_loaded_at
FROM kept_lines
WHERE kind = 'delivery'
GROUP BY ALL
