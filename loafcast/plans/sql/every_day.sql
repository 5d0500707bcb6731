-- Each day that a line or a holiday rule can reach, with its calendar parts.
SELECT
    range::DATE AS date,
    (isodow(range) - 1)::INT AS day_of_week,
    month(range)::INT AS month,
    quarter(range)::INT AS quarter,
    (day(range) // 7 + 1)::INT AS week_in_month,
    CASE
        WHEN strftime(range, '%m-%d') BETWEEN '03-20' AND '06-20' THEN 'spring'
        WHEN strftime(range, '%m-%d') BETWEEN '06-21' AND '09-22' THEN 'summer'
        WHEN strftime(range, '%m-%d') BETWEEN '09-23' AND '12-20' THEN 'autumn'
        ELSE 'winter'
    END AS season_name
FROM range(DATE '1899-01-01', DATE '2102-01-01', INTERVAL 1 DAY)
