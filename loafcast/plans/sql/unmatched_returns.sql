WITH supplied AS (
    SELECT DISTINCT delivery_point_id, product_id, date AS supply_date FROM kept_lines WHERE kind = 'delivery'
),
unmatched AS (
    SELECT delivery_point_id, product_id, date, count(*) AS return_lines, sum(quantity) AS returned
    FROM kept_lines
    GROUP BY ALL
    HAVING bool_and(kind = 'return')
)
SELECT
    unmatched.*,
    max(supply_date) FILTER (supply_date < date) AS previous_delivery_date,
    min(supply_date) FILTER (supply_date > date) AS next_delivery_date
FROM unmatched
LEFT JOIN supplied USING (delivery_point_id, product_id)
GROUP BY ALL
