WITH easters AS (
    SELECT
        range AS year,
        (19 * (year % 19) + 15) % 30 AS d,
        (2 * (year % 4) + 4 * (year % 7) - d + 34) % 7 AS e,
        make_date(year, (d + e + 114) // 31, (d + e + 114) % 31 + 1) + 13 AS easter
    FROM range(1900, 2100)
),
given AS (
    SELECT
        rule_id,
        holiday_name,
        observed,
        CASE
            WHEN easter_offset IS NULL THEN TRY(make_date(year, fixed_month, fixed_day))
            WHEN easter_offset BETWEEN -366 AND 366 THEN easter + easter_offset
        END AS date
    FROM (SELECT *, unnest(range(1900, 2100)) AS year FROM holiday_rules)
    JOIN easters USING (year)
),
holidays AS (
    SELECT date, arg_min(holiday_name, rule_id) AS holiday_name FROM given WHERE date IS NOT NULL GROUP BY date
    UNION
    SELECT free.date, NULL
    FROM (SELECT date FROM given WHERE observed AND isodow(date) = 7) AS sunday
    ASOF JOIN (SELECT date FROM every_day EXCEPT SELECT date FROM given) AS free ON free.date > sunday.date
)
SELECT holidays.date, holiday_name, open_day.date AS next_open_date
FROM holidays
ASOF JOIN (SELECT date FROM every_day EXCEPT SELECT date FROM holidays) AS open_day ON open_day.date > holidays.date
