SELECT *, bool_and(idle_days > 14 AND idle_days > 3 * usual_gap) OVER (PARTITION BY delivery_point_id) AS point_dormant
FROM (
    SELECT
        delivery_point_id, product_id, last_deliv_date,
        (as_of - last_deliv_date)::INT AS idle_days,
        list_avg(gaps[:20]) AS usual_gap
    FROM series_ends
)
QUALIFY idle_days > 14 AND idle_days > 3 * usual_gap
