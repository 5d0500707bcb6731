SELECT
    grain,
    member,
    count(*) AS delivery_days,
    sum(deliveries) AS delivered,
    sum(sale_without_increase) AS sold,
    100 * (delivered - sold) / nullif(delivered, 0) AS return_rate
FROM (
    SELECT
        *,
        unnest(['total', 'category', 'product', 'point', 'month']) AS grain,
        unnest(['all', category_description, product_id, delivery_point_id, strftime(date, '%Y-%m')]) AS member
    FROM net_days
    WHERE frequent
)
GROUP BY grain, member
