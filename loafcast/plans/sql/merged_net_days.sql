-- Net sales on each delivery day of every series, from the history and the feed together.
WITH lines AS (
    SELECT kind, delivery_point_id, product_id, date, quantity, category_description FROM kept_lines
    UNION ALL
    SELECT kind, delivery_point_id, product_id, date, quantity, category
    FROM read_movement_files AS line
    JOIN catalog_codes AS code USING (product_id)
    WHERE line.status = 'ok' AND code.status = 'usable'
)
SELECT
    delivery_point_id,
    product_id,
    date,
    category_description,
    sum(quantity) FILTER (kind = 'delivery') AS deliveries,
    sum(quantity) FILTER (kind = 'return') AS booked,
    CASE WHEN booked >= 1 THEN booked ELSE 0 END AS returns,
    CASE WHEN returns >= deliveries THEN deliveries ELSE deliveries - returns END AS sale_without_increase,
    sale_without_increase * CASE category_description WHEN 'Dnevni hleb' THEN 1.03e0 ELSE 1.04e0 END AS sale,
    count(*) OVER (PARTITION BY delivery_point_id, product_id) > 60 AS frequent
FROM lines
GROUP BY delivery_point_id, product_id, date, category_description
HAVING bool_or(kind = 'delivery')
