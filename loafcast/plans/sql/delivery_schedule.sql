WITH RECURSIVE planned AS (
    SELECT
        delivery_point_id, product_id, 1 AS delivery_no, predicted_date_avoiding_holidays AS delivery_date,
        greatest(quantity_predictions, 0) AS quantity, gap_days
    FROM baseline_forecast
    ANTI JOIN dormant_series USING (delivery_point_id, product_id)
    UNION ALL
    SELECT
        delivery_point_id, product_id, delivery_no + 1, coalesce(next_open_date, delivery_date + gap_days),
        quantity, gap_days
    FROM planned
    LEFT JOIN holiday_calendar ON date = delivery_date + gap_days
    WHERE delivery_no < 28
)
SELECT * EXCLUDE (gap_days) FROM planned WHERE delivery_date <= (SELECT max(date) + 28 FROM prepare_daily_sales)
