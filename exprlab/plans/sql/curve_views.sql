-- Per-fold threshold tables of the stand-in scores (continues study_views).
, thresholds AS (
    SELECT fold, score, count(*) FILTER (WHERE class = 1) AS pos,
           count(*) FILTER (WHERE class <> 1) AS neg
    FROM scored GROUP BY fold, score),
cum AS (
    SELECT fold, score, pos, neg,
           sum(pos) OVER (PARTITION BY fold ORDER BY score DESC) AS tps,
           sum(neg) OVER (PARTITION BY fold ORDER BY score DESC) AS fps,
           sum(pos) OVER (PARTITION BY fold) AS p_all,
           sum(neg) OVER (PARTITION BY fold) AS n_all,
           lag(pos) OVER (PARTITION BY fold ORDER BY score DESC) AS prev_pos,
           lead(pos) OVER (PARTITION BY fold ORDER BY score DESC) AS next_pos,
           lead(neg) OVER (PARTITION BY fold ORDER BY score DESC) AS next_neg,
           row_number() OVER (PARTITION BY fold ORDER BY score DESC) AS rn
    FROM thresholds),
roc AS (
    SELECT fold, score AS threshold, fps / n_all AS fpr, tps / p_all AS tpr FROM cum
    WHERE p_all > 0 AND n_all > 0
      AND (rn = 1 OR next_pos IS NULL OR next_pos <> pos OR next_neg <> neg)
    UNION ALL
    SELECT DISTINCT fold, 'Infinity'::DOUBLE, 0.0, 0.0 FROM cum WHERE p_all > 0 AND n_all > 0),
pr AS (
    SELECT fold, score AS threshold, tps / (tps + fps) AS precision, tps / p_all AS recall
    FROM cum WHERE p_all > 0
    UNION ALL
    SELECT DISTINCT fold, NULL::DOUBLE, 1.0, 0.0 FROM cum WHERE p_all > 0),
grid AS (SELECT i AS grid_idx, i * (1.0::DOUBLE / 99) AS g FROM range(100) t(i)),
roc_pts AS (
    SELECT fold, fpr AS x, tpr AS y,
           lead(fpr) OVER w AS x1, lead(tpr) OVER w AS y1,
           row_number() OVER w AS idx
    FROM roc WINDOW w AS (PARTITION BY fold ORDER BY threshold DESC)),
roc_pick AS (
    SELECT p.fold, g.grid_idx, g.g, p.x, p.y, p.x1, p.y1,
           row_number() OVER (PARTITION BY p.fold, g.grid_idx ORDER BY p.idx DESC) AS pick
    FROM roc_pts p JOIN grid g ON p.x <= g.g),
roc_resampled AS (
    SELECT fold, grid_idx::INTEGER AS grid_idx, g AS fpr,
           CASE WHEN grid_idx = 0 THEN 0.0
                WHEN x1 IS NULL THEN y ELSE (y1 - y) / (x1 - x) * (g - x) + y END AS tpr
    FROM roc_pick WHERE pick = 1),
pr_pts AS (
    SELECT fold, recall AS x, precision AS y,
           lead(recall) OVER w AS x1, lead(precision) OVER w AS y1,
           row_number() OVER w AS idx
    FROM pr WINDOW w AS (PARTITION BY fold ORDER BY threshold DESC NULLS FIRST)),
pr_pick AS (
    SELECT p.fold, g.grid_idx, g.g, p.x, p.y, p.x1, p.y1,
           row_number() OVER (PARTITION BY p.fold, g.grid_idx ORDER BY p.idx DESC) AS pick
    FROM pr_pts p JOIN grid g ON p.x <= g.g),
pr_resampled AS (
    SELECT fold, grid_idx::INTEGER AS grid_idx, g AS recall,
           CASE WHEN x1 IS NULL THEN y ELSE (y1 - y) / (x1 - x) * (g - x) + y END AS precision
    FROM pr_pick WHERE pick = 1)
