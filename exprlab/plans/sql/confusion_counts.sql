, classes AS (SELECT DISTINCT class FROM labelled),
grid AS (
    SELECT f.fold, t.class AS true_class, p.class AS predicted_class
    FROM (SELECT DISTINCT fold FROM scored) f CROSS JOIN classes t CROSS JOIN classes p)
SELECT g.fold, g.true_class, g.predicted_class,
       (SELECT count(*) FROM scored s
        WHERE s.fold = g.fold AND s.class = g.true_class AND s.prediction = g.predicted_class) AS n
FROM grid g
