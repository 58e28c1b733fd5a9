-- uses: curve_views
SELECT fold, CASE WHEN max(p_all) > 0 THEN sum(pos / p_all * (tps / (tps + fps))) END AS ap
FROM cum GROUP BY fold
