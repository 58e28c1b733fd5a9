-- uses: variance_views
SELECT v.feature_id, v.variance, c.cut FROM variances v CROSS JOIN variance_cut c
WHERE v.variance >= c.cut
