-- uses: curve_views
, agg AS (
    SELECT grid_idx, any_value(fpr) AS fpr, avg(tpr) AS m, stddev_pop(tpr) AS std,
           count(*)::INTEGER AS n_folds
    FROM roc_resampled GROUP BY grid_idx),
adj AS (SELECT *, CASE WHEN grid_idx = 99 THEN 1.0 ELSE m END AS mean FROM agg)
SELECT grid_idx, fpr, mean, std, greatest(mean - std, 0.0) AS lower,
       least(mean + std, 1.0) AS upper, n_folds FROM adj
