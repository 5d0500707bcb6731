SELECT forecast.*, coalesce(next_open_date, predicted_delivery_date) AS predicted_date_avoiding_holidays
FROM (
    SELECT
        delivery_point_id,
        product_id,
        round_even(round(list_avg(gaps[:20]), 6), 0)::INT AS gap_days,
        round_even(round(list_avg(sales[:7]), 6), 0) + 0e0 AS quantity_predictions,
        greatest(last_deliv_date + gap_days, as_of + 1) AS predicted_delivery_date
    FROM series_ends
) AS forecast
LEFT JOIN holiday_calendar ON date = predicted_delivery_date
