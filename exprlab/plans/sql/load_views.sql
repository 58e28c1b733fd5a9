-- Distinct quantification rows, placed among the loads of their run, sample and gene.
, loads AS (
    SELECT run_id, sample_id, gene_id, CASE WHEN isnan(tpm) THEN NULL ELSE tpm END AS tpm,
           read_count, loaded_at, count(*) AS n
    FROM quant GROUP BY ALL),
placed AS (
    SELECT *, row_number() OVER best AS place, first_value(loaded_at) OVER best AS last_load,
           first_value(tpm) OVER best AS winner_tpm
    FROM loads
    WINDOW best AS (PARTITION BY run_id, sample_id, gene_id
                    ORDER BY loaded_at DESC, tpm DESC NULLS LAST, read_count DESC NULLS LAST))
