WITH days AS (
    SELECT
        category_description,
        sale_without_increase AS actual,
        avg(actual) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS level
    FROM net_days
    WHERE frequent
    WINDOW series AS (PARTITION BY delivery_point_id, product_id ORDER BY date)
    QUALIFY row_number() OVER series > 7
),
plans AS (
    SELECT *, level * (1 + uplift_percent / 100) AS plan
    FROM (SELECT *, unnest([0, 2, 3, 4, 6]) AS uplift_percent FROM days)
)
SELECT
    category_description,
    uplift_percent,
    count(*) AS delivery_days,
    sum(plan) AS planned,
    sum(actual) AS sold,
    sum(greatest(plan - actual, 0)) AS surplus,
    sum(greatest(actual - plan, 0)) AS shortage
FROM plans
GROUP BY ALL
