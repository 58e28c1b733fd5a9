, classes AS (SELECT DISTINCT class FROM labelled),
per_class AS (
    SELECT f.fold, c.class,
           count(*) FILTER (WHERE s.class = c.class AND s.prediction = c.class) AS tp,
           count(*) FILTER (WHERE s.prediction = c.class) AS predicted,
           count(*) FILTER (WHERE s.class = c.class) AS support
    FROM (SELECT DISTINCT fold FROM scored) f CROSS JOIN classes c
    JOIN scored s ON s.fold = f.fold
    GROUP BY f.fold, c.class),
rows AS (
    SELECT fold, class::VARCHAR AS row,
           CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
           CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall, support, tp
    FROM per_class),
rows_f1 AS (
    SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                   ELSE 2 * precision * recall / (precision + recall) END AS f1
    FROM rows),
totals AS (
    SELECT fold, sum(support) AS n, sum(tp) AS tp, avg(precision) AS mp, avg(recall) AS mr,
           avg(f1) AS mf, sum(precision * support) / sum(support) AS wp,
           sum(recall * support) / sum(support) AS wr, sum(f1 * support) / sum(support) AS wf
    FROM rows_f1 GROUP BY fold)
SELECT fold, row, precision::DOUBLE AS precision, recall::DOUBLE AS recall, f1::DOUBLE AS f1,
       support::BIGINT AS support FROM rows_f1
UNION ALL SELECT fold, 'accuracy', NULL, NULL, tp / n, n::BIGINT FROM totals
UNION ALL SELECT fold, 'macro', mp, mr, mf, n::BIGINT FROM totals
UNION ALL SELECT fold, 'weighted', wp, wr, wf, n::BIGINT FROM totals
