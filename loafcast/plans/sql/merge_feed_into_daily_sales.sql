SELECT
    delivery_point_id,
    product_id,
    date,
    merged.deliveries,
    merged.returns,
    merged.sale,
    merged.sale_without_increase,
    CASE
        WHEN earlier.deliveries IS NULL THEN 'inserted'
        WHEN earlier.deliveries <> merged.deliveries OR earlier.returns <> merged.returns THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM merged_net_days AS merged
LEFT JOIN prepare_daily_sales AS earlier USING (delivery_point_id, product_id, date)
WHERE frequent
