-- Each catalog code with its status.
SELECT
    procut_code AS product_id,
    sum(copies)::BIGINT AS catalog_rows,
    count(*) AS versions,
    min(product_name) AS name,
    min(category_description) AS category,
    CASE
        WHEN versions > 1 THEN 'conflicting'
        WHEN coalesce(name, '') IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN') THEN 'incomplete'
        WHEN coalesce(category, '') IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN') THEN 'incomplete'
        WHEN category NOT IN ('Dnevni hleb', 'Rezani hlebovi') THEN 'other_category'
        ELSE 'usable'
    END AS status
FROM (SELECT procut_code, product_name, category_description, count(*) AS copies FROM product_catalog GROUP BY ALL)
WHERE procut_code NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN')
GROUP BY procut_code
