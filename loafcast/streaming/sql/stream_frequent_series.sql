SELECT delivery_point_id, product_id, list(known_at ORDER BY known_at)[61] AS eligible_at, count(*) AS delivery_dates
FROM (
    SELECT delivery_point_id, product_id, date, min(loaded_at) AS known_at
    FROM kept_lines
    WHERE kind = 'delivery'
    GROUP BY ALL
)
GROUP BY delivery_point_id, product_id
HAVING delivery_dates > 60
