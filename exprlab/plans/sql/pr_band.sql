-- uses: curve_views
, agg AS (
    SELECT grid_idx, any_value(recall) AS recall, avg(precision) AS mean,
           stddev_pop(precision) AS std, count(*)::INTEGER AS n_folds
    FROM pr_resampled GROUP BY grid_idx)
SELECT grid_idx, recall, mean, std, greatest(mean - std, 0.0) AS lower,
       least(mean + std, 1.0) AS upper, n_folds FROM agg
