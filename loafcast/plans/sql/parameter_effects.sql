SELECT
    model,
    parameter_name,
    parameter_value,
    count(*) AS candidates,
    count(DISTINCT search_id) AS searches,
    count(*) FILTER (rank_no = 1) AS top_ranked,
    avg(mean_mae - lowest) AS mean_excess,
    min(mean_mae - lowest) AS least_excess
FROM (
    SELECT
        *,
        unnest(['max_depth', 'num_leaves', 'learning_rate', 'n_estimators', 'colsample_bytree', 'objective'])
            AS parameter_name,
        unnest([
            max_depth::TEXT, num_leaves::TEXT, printf('%.2f', learning_rate),
            n_estimators::TEXT, printf('%.2f', colsample_bytree), objective
        ]) AS parameter_value
    FROM cv_report
    WHERE mean_mae IS NOT NULL
)
JOIN (SELECT search_id, min(mean_mae) AS lowest FROM cv_report GROUP BY search_id) USING (search_id)
GROUP BY ALL
