-- uses: variance_views
SELECT count(variance) AS count, avg(variance) AS mean, stddev_samp(variance) AS std,
       min(variance) AS min, quantile_cont(variance, 0.25) AS q25,
       quantile_cont(variance, 0.5) AS q50, quantile_cont(variance, 0.75) AS q75,
       max(variance) AS max
FROM variances WHERE variance IS NOT NULL
