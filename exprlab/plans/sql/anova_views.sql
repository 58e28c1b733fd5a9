-- ANOVA F of every kept gene over the labelled samples (continues study_views).
, cls AS (
    SELECT feature_id, class, count(value) AS n_c, avg(value) AS mean_c
    FROM dense GROUP BY feature_id, class),
grand AS (
    SELECT feature_id, sum(n_c * mean_c) / sum(n_c) AS mean_all, sum(n_c) AS n,
           count(*) FILTER (WHERE n_c > 0) AS k
    FROM cls GROUP BY feature_id),
ssw AS (
    SELECT d.feature_id, sum((d.value - c.mean_c) ^ 2) AS ssw
    FROM dense d JOIN cls c USING (feature_id, class)
    WHERE d.value IS NOT NULL GROUP BY d.feature_id),
ssb AS (
    SELECT c.feature_id, sum(c.n_c * (c.mean_c - g.mean_all) ^ 2) AS ssb
    FROM cls c JOIN grand g USING (feature_id) WHERE c.n_c > 0 GROUP BY c.feature_id),
scores AS (
    SELECT g.feature_id,
           CASE WHEN g.k < 2 OR g.n - g.k <= 0 THEN 'NaN'::DOUBLE
                WHEN w.ssw = 0 AND b.ssb = 0 THEN 'NaN'::DOUBLE
                WHEN w.ssw = 0 THEN 'Infinity'::DOUBLE
                ELSE (b.ssb / (g.k - 1)) / (w.ssw / (g.n - g.k)) END AS f_score
    FROM grand g JOIN ssw w USING (feature_id) JOIN ssb b USING (feature_id))
