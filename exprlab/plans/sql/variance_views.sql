-- Per-gene variances over the labelled samples (continues study_views).
, variances AS (
    SELECT feature_id, count(value) AS n, var_samp(value) AS variance, var_pop(value) AS pop_variance
    FROM dense GROUP BY feature_id),
variance_cut AS (
    SELECT quantile_cont(variance, 0.75) AS cut FROM variances WHERE variance IS NOT NULL)
