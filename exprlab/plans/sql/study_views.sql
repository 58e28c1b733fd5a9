-- Shared definitions of the study's tables, in DuckDB SQL over views named
-- after the input tables (runs, quant, samples, matrix_rows, matrix_columns).
-- Each query file continues this WITH list.
WITH
passing AS (
    SELECT run_id, started_at FROM runs WHERE qc_pass IS DISTINCT FROM false),
chosen AS (
    SELECT sample_id, run_id FROM (
        SELECT p.sample_id, p.run_id,
               row_number() OVER (PARTITION BY p.sample_id
                                  ORDER BY r.started_at DESC, p.run_id DESC) AS rn
        FROM (SELECT DISTINCT sample_id, run_id FROM quant) p
        JOIN passing r USING (run_id))
    WHERE rn = 1),
chosen_rows AS (
    SELECT sample_id, gene_id, run_id, value FROM (
        SELECT q.sample_id, q.gene_id, q.run_id,
               CASE WHEN isnan(q.tpm) THEN NULL ELSE q.tpm END AS value,
               row_number() OVER (
                   PARTITION BY q.sample_id, q.run_id, q.gene_id
                   ORDER BY q.loaded_at DESC,
                            CASE WHEN isnan(q.tpm) THEN NULL ELSE q.tpm END DESC NULLS LAST) AS rn
        FROM quant q JOIN chosen c USING (sample_id, run_id))
    WHERE rn = 1),
matrix AS (
    SELECT sample_id, gene_id, value, run_id FROM chosen_rows
    WHERE value IS NULL OR value <> 0),
universe AS (
    SELECT sample_id, run_id, count(*) AS n_rows,
           count(*) FILTER (WHERE value <> 0) AS n_nonzero,
           count(*) FILTER (WHERE value IS NULL) AS n_missing
    FROM chosen_rows GROUP BY sample_id, run_id),
n_universe AS (SELECT count(*) AS n FROM universe),
cleaned AS (
    SELECT sample_id, nullif(lower(trim(status)), '') AS label FROM samples),
label_sets AS (
    SELECT sample_id, count(DISTINCT label) AS n_labels, min(label) AS label
    FROM cleaned GROUP BY sample_id),
labels AS (
    SELECT sample_id, label, (dense_rank() OVER (ORDER BY label) - 1)::INTEGER AS class
    FROM label_sets WHERE n_labels = 1),
labelled AS (
    SELECT * FROM labels WHERE sample_id IN (SELECT sample_id FROM universe)),
prevalent AS (
    SELECT gene_id AS feature_id, count(*) FILTER (WHERE value > 1) AS n_above
    FROM matrix GROUP BY gene_id
    HAVING count(*) FILTER (WHERE value > 1) > 0.2::DOUBLE * (SELECT n FROM n_universe)),
logged AS (
    SELECT m.sample_id, m.gene_id AS feature_id, log2(m.value + 1) AS value
    FROM matrix m JOIN prevalent p ON m.gene_id = p.feature_id),
dataset AS (
    SELECT d.sample_id, d.feature_id, d.value, l.class
    FROM logged d JOIN labels l USING (sample_id)),
dictionary AS (
    SELECT feature_id, (row_number() OVER (ORDER BY feature_id) - 1)::INTEGER AS feature_pos
    FROM prevalent),
dense AS (
    -- labelled samples x kept genes; absent cells are 0, a null value stays null
    SELECT l.sample_id, l.class, p.feature_id,
           CASE WHEN d.sample_id IS NULL THEN 0.0 ELSE d.value END AS value
    FROM labelled l CROSS JOIN prevalent p
    LEFT JOIN dataset d ON d.sample_id = l.sample_id AND d.feature_id = p.feature_id),
standin_d AS (
    SELECT l.sample_id, l.class,
           coalesce((SELECT count(*) FROM matrix m
                     WHERE m.sample_id = l.sample_id AND m.value > 1), 0) AS d
    FROM labelled l),
scored AS (
    SELECT sample_id, class, (d % 1000) / 1000.0::DOUBLE AS score,
           CASE WHEN (d % 1000) / 1000.0::DOUBLE > 0.5 THEN 1 ELSE 0 END AS prediction,
           (d % 5)::INTEGER AS fold
    FROM standin_d)
