SELECT
    product_id,
    coalesce(min(catalog_rows), 0) AS catalog_rows,
    coalesce(min(versions), 0) AS versions,
    count(*) FILTER (kind = 'delivery') AS delivery_lines,
    count(*) FILTER (kind = 'return') AS return_lines,
    coalesce(min(status), 'unknown') AS status
FROM booked_lines
FULL JOIN catalog_codes USING (product_id)
WHERE product_id NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN')
GROUP BY product_id
