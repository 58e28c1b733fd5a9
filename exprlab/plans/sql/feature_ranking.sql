-- uses: anova_views percentile_views
SELECT (row_number() OVER (ORDER BY rs DESC, feature_id))::INTEGER AS rank, feature_id, f_score
FROM selected WHERE percentile = 25
