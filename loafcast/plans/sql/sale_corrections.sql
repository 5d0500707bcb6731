SELECT
    product_id,
    CASE
        WHEN booked IS NULL THEN 'none'
        WHEN booked < 1 THEN 'below_one'
        WHEN booked = deliveries THEN 'full'
        WHEN booked > deliveries THEN 'excess'
        ELSE 'partial'
    END AS return_case,
    count(*) AS delivery_days,
    sum(deliveries) AS delivered,
    coalesce(sum(booked), 0) AS booked_returns,
    sum(deliveries - sale_without_increase) AS counted_returns
FROM net_days
WHERE frequent
GROUP BY ALL
