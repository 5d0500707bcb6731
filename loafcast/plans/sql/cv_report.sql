WITH fits AS (
    SELECT DISTINCT * FROM search_log WHERE fold BETWEEN 0 AND 3
),
settings AS (
    SELECT DISTINCT ON (search_id, candidate_no)
        search_id, candidate_no, model, max_depth, num_leaves, learning_rate, n_estimators, colsample_bytree, objective
    FROM fits
    ORDER BY fold
),
errors AS (
    SELECT
        search_id,
        candidate_no,
        min(mae) FILTER (fold = 0 AND isfinite(mae)) AS mae_fold_0,
        min(mae) FILTER (fold = 1 AND isfinite(mae)) AS mae_fold_1,
        min(mae) FILTER (fold = 2 AND isfinite(mae)) AS mae_fold_2,
        min(mae) FILTER (fold = 3 AND isfinite(mae)) AS mae_fold_3,
        (mae_fold_0 + mae_fold_1 + mae_fold_2 + mae_fold_3) / 4 AS mean_mae,
        CASE WHEN mean_mae IS NOT NULL THEN stddev_pop(mae) FILTER (isfinite(mae)) END AS std_mae,
        rank() OVER (PARTITION BY search_id ORDER BY round(mean_mae, 9) NULLS LAST)::INT AS rank_no,
        avg(fit_seconds) FILTER (isfinite(fit_seconds)) AS mean_fit_seconds
    FROM fits
    GROUP BY search_id, candidate_no
)
SELECT * FROM settings JOIN errors USING (search_id, candidate_no)
