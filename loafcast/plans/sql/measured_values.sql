-- Sales and gaps in long form.
SELECT product_id, date, 'sold' AS measure, sale_without_increase AS value FROM base_features
UNION ALL
SELECT product_id, date, 'gap', days_until_next_date FROM base_features WHERE days_until_next_date IS NOT NULL
