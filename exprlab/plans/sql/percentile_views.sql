-- The percentile rule over the ANOVA scores (continues anova_views).
, ranked AS (
    SELECT feature_id, f_score,
           round(CASE WHEN isnan(f_score) THEN -1.0
                      WHEN isinf(f_score) THEN 1e300 ELSE f_score END, 9) AS rs
    FROM scores),
cuts AS (
    SELECT 20 AS percentile, quantile_cont(rs, 0.8) AS cut, count(*) AS m FROM ranked
    UNION ALL SELECT 25, quantile_cont(rs, 0.75), count(*) FROM ranked
    UNION ALL SELECT 45, quantile_cont(rs, 0.55), count(*) FROM ranked
    UNION ALL SELECT 50, quantile_cont(rs, 0.5), count(*) FROM ranked),
marked AS (
    SELECT c.percentile, c.m, r.feature_id, r.f_score, r.rs,
           r.rs > c.cut AS above, r.rs = c.cut AS tie
    FROM ranked r CROSS JOIN cuts c),
counted AS (
    SELECT *, sum(above::INTEGER) OVER (PARTITION BY percentile) AS n_above,
           row_number() OVER (PARTITION BY percentile, tie ORDER BY feature_id) AS tie_rank
    FROM marked),
selected AS (
    SELECT percentile, feature_id, f_score, rs FROM counted
    WHERE above OR (tie AND n_above + tie_rank <= floor(m * percentile / 100)))
