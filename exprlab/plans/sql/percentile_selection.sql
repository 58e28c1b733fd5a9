-- uses: anova_views percentile_views
SELECT percentile::INTEGER AS percentile, feature_id, f_score FROM selected
