SELECT DISTINCT model, tuned_at, max_depth, num_leaves, learning_rate, n_estimators, colsample_bytree, objective
FROM stored_parameters
UNION ALL BY NAME
SELECT
    model, tuned_at, max_depth, num_leaves, learning_rate, n_estimators, colsample_bytree, objective,
    search_id, candidate_no, mean_mae
FROM cv_report
JOIN (SELECT search_id, max(finished_at) AS tuned_at FROM search_log GROUP BY search_id) USING (search_id)
WHERE rank_no = 1 AND mean_mae IS NOT NULL
QUALIFY candidate_no = min(candidate_no) OVER (PARTITION BY search_id)
