SELECT
    date,
    count(*) AS series_count,
    sum(deliveries) AS delivered,
    sum(sale_without_increase) AS sold,
    delivered - sold AS surplus,
    avg(surplus) OVER () AS mean_daily_surplus
FROM prepare_daily_sales
GROUP BY date
