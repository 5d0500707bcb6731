WITH days AS (
    SELECT
        delivery_point_id,
        product_id,
        date,
        count(*) FILTER (late) AS late_lines,
        sum(quantity) FILTER (kind = 'delivery' AND NOT late) AS first_deliveries,
        sum(quantity) FILTER (kind = 'return' AND NOT late) AS first_returns,
        max(loaded_at) AS settled_at
    FROM (SELECT *, loaded_at >= date + INTERVAL 30 HOUR AS late FROM kept_lines)
    GROUP BY ALL
)
SELECT
    delivery_point_id,
    product_id,
    date,
    late_lines,
    first_deliveries,
    first_deliveries - if(first_returns >= 1 AND first_returns < first_deliveries, first_returns, 0) AS first_sold,
    deliveries AS final_deliveries,
    sale_without_increase AS final_sold,
    settled_at
FROM prepare_daily_sales
JOIN days USING (delivery_point_id, product_id, date)
WHERE late_lines > 0
