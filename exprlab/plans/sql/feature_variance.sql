-- uses: variance_views
SELECT feature_id, n, CASE WHEN n >= 2 THEN variance END AS variance FROM variances
