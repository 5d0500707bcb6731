SELECT delivery_point_id, product_id, date, deliveries, returns, sale, sale_without_increase
FROM net_days
WHERE frequent
