WITH months AS (
    SELECT
        customer_id,
        date_trunc('month', date)::DATE AS month_start,
        count(DISTINCT delivery_point_id) AS points,
        coalesce(sum(quantity) FILTER (kind = 'delivery'), 0) AS delivered,
        coalesce(sum(quantity) FILTER (kind = 'return'), 0) AS returned,
        100 * returned / nullif(delivered, 0) AS return_rate
    FROM kept_lines
    GROUP BY customer_id, month_start
)
SELECT months.*, earlier.return_rate AS return_rate_year_before
FROM months
LEFT JOIN months AS earlier
    ON earlier.customer_id = months.customer_id AND earlier.month_start = months.month_start - INTERVAL 12 MONTH
