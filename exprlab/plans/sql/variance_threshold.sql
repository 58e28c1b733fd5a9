-- uses: variance_views
SELECT feature_id, pop_variance FROM variances
WHERE pop_variance > (SELECT cut FROM variance_cut)
