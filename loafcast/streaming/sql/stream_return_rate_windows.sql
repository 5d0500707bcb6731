SELECT
    delivery_point_id,
    date_trunc('week', date)::DATE - days_back AS window_start,
    coalesce(sum(quantity) FILTER (kind = 'delivery'), 0) AS delivered,
    coalesce(sum(quantity) FILTER (kind = 'return'), 0) AS returned,
    CASE WHEN delivered > 0 THEN 100 * returned / delivered END AS return_rate,
    delivered > 0 AND 100 * returned > 13 * delivered AS alert
FROM (SELECT *, unnest([0, 7, 14, 21]) AS days_back FROM kept_lines)
GROUP BY delivery_point_id, window_start
