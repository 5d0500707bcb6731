WITH winners AS (
    SELECT DISTINCT ON (as_of, delivery_point_id, product_id, model)
        as_of, delivery_point_id, product_id, model, round_even(score, 0) + 0e0 AS whole
    FROM past_scores
    WHERE isfinite(score) AND abs(score) < 100000
    ORDER BY score_id
),
scores AS (
    SELECT
        as_of, delivery_point_id, product_id,
        min(whole) FILTER (model = 'quantity') AS quantity_predictions,
        min(whole) FILTER (model = 'gap')::INT AS gap_days
    FROM winners
    GROUP BY ALL
),
projected AS (
    SELECT
        scores.* EXCLUDE (gap_days),
        CASE WHEN date + gap_days IS NOT NULL THEN greatest(date + gap_days, as_of + 1) END AS predicted_delivery_date
    FROM scores
    ASOF LEFT JOIN (SELECT DISTINCT delivery_point_id, product_id, date FROM kept_lines WHERE kind = 'delivery') AS days
        ON days.delivery_point_id = scores.delivery_point_id AND days.product_id = scores.product_id AND date <= as_of
    WHERE quantity_predictions IS NOT NULL
)
SELECT projected.*, coalesce(next_open_date, predicted_delivery_date) AS predicted_date_avoiding_holidays
FROM projected
LEFT JOIN holiday_calendar ON date = predicted_delivery_date
