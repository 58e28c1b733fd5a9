-- uses: anova_views
SELECT feature_id, f_score FROM scores
