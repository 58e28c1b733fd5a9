, of_run AS (SELECT u.sample_id, u.run_id, r.instrument, r.protocol FROM universe u LEFT JOIN runs r USING (run_id)),
long AS (
    SELECT sample_id, 'run_id' AS factor, run_id AS value FROM of_run
    UNION ALL SELECT sample_id, 'instrument', nullif(lower(trim(instrument)), '') FROM of_run
    UNION ALL SELECT sample_id, 'protocol', nullif(lower(trim(protocol)), '') FROM of_run
    UNION ALL SELECT sample_id, 'batch', nullif(lower(trim(batch)), '') FROM samples
    UNION ALL SELECT sample_id, 'sex', nullif(lower(trim(sex)), '') FROM samples
    UNION ALL SELECT sample_id, 'tissue', nullif(lower(trim(tissue)), '') FROM samples),
counted AS (
    SELECT l.factor, l.sample_id, min(l.value) AS value, any_value(d.label) AS label
    FROM long l JOIN labelled d USING (sample_id)
    GROUP BY l.factor, l.sample_id HAVING count(DISTINCT l.value) = 1),
by_value AS (SELECT factor, value, count(*) AS r FROM counted GROUP BY ALL),
by_label AS (SELECT factor, label, count(*) AS c FROM counted GROUP BY ALL),
sizes AS (
    SELECT factor, count(*) AS n, count(DISTINCT value) AS n_levels, count(DISTINCT label) AS n_labels
    FROM counted GROUP BY factor),
chi AS (
    SELECT v.factor, sum((coalesce(o.o, 0) - v.r * b.c / s.n::DOUBLE) ^ 2 / (v.r * b.c / s.n::DOUBLE)) AS chi2
    FROM by_value v JOIN by_label b USING (factor) JOIN sizes s USING (factor)
    LEFT JOIN (SELECT factor, value, label, count(*) AS o FROM counted GROUP BY ALL) o
        ON o.factor = v.factor AND o.value = v.value AND o.label = b.label
    GROUP BY v.factor)
SELECT f.factor, coalesce(s.n, 0) AS n, coalesce(s.n_levels, 0) AS n_levels,
       CASE WHEN least(n_levels, n_labels) > 1 THEN chi2 END AS chi2,
       CASE WHEN least(n_levels, n_labels) > 1 THEN sqrt(chi2 / (n * (least(n_levels, n_labels) - 1))) END AS cramers_v
FROM (SELECT DISTINCT factor FROM long) f LEFT JOIN sizes s USING (factor) LEFT JOIN chi USING (factor)
