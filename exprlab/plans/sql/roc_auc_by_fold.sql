-- uses: curve_views
SELECT fold, CASE WHEN max(p_all) > 0 AND max(n_all) > 0
                  THEN sum(neg * (tps - pos + pos / 2.0)) / (max(p_all) * max(n_all)) END AS auc
FROM cum GROUP BY fold
