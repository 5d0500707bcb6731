SELECT
    product_id,
    row_number() OVER (PARTITION BY product_id ORDER BY surplus DESC, delivery_point_id)::INT AS rank_no,
    delivery_point_id,
    delivered,
    surplus,
    100 * surplus / nullif(delivered, 0) AS return_rate,
    surplus / sum(surplus) OVER (PARTITION BY product_id) AS surplus_share
FROM (
    SELECT
        product_id,
        delivery_point_id,
        sum(deliveries) AS delivered,
        delivered - sum(sale_without_increase) AS surplus
    FROM prepare_daily_sales
    GROUP BY product_id, delivery_point_id
)
QUALIFY rank_no <= 10 AND surplus > 0
