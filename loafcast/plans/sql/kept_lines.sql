-- The valid lines of usable products.
SELECT line.*, name AS product_name, category AS category_description
FROM valid_lines AS line
JOIN catalog_codes USING (product_id)
WHERE status = 'usable'
