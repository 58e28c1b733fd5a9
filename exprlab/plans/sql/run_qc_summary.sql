-- uses: load_views
, tagged AS (
    SELECT p.*, CASE
        WHEN r.run_id IS NULL THEN 'unknown_run'
        WHEN r.qc_pass IS NOT DISTINCT FROM false THEN 'failed_run'
        WHEN c.run_id IS NULL THEN 'superseded_run'
        WHEN p.loaded_at < p.last_load THEN 'stale_load'
        WHEN p.place > 1 THEN 'tied_load'
        WHEN p.tpm IS NULL THEN 'missing_value'
        ELSE 'used' END AS status
    FROM placed p LEFT JOIN runs r ON r.run_id = p.run_id
    LEFT JOIN chosen c ON c.sample_id = p.sample_id AND c.run_id = p.run_id),
all_runs AS (SELECT run_id FROM runs UNION SELECT run_id FROM quant)
SELECT a.run_id, any_value(r.qc_pass) AS qc_pass,
       coalesce(sum(n), 0)::BIGINT AS n_rows, count(DISTINCT sample_id) AS n_samples,
       coalesce(sum(n) FILTER (WHERE status = 'used'), 0)::BIGINT AS n_used,
       CASE WHEN sum(n) > 0 THEN coalesce(sum(n) FILTER (WHERE status = 'used'), 0) / sum(n)::DOUBLE END AS used_share,
       coalesce(sum(n) FILTER (WHERE status = 'unknown_run'), 0)::BIGINT AS n_unknown_run,
       coalesce(sum(n) FILTER (WHERE status = 'failed_run'), 0)::BIGINT AS n_failed_run,
       coalesce(sum(n) FILTER (WHERE status = 'superseded_run'), 0)::BIGINT AS n_superseded_run,
       coalesce(sum(n) FILTER (WHERE status = 'stale_load'), 0)::BIGINT AS n_stale_load,
       coalesce(sum(n) FILTER (WHERE status = 'tied_load'), 0)::BIGINT AS n_tied_load,
       coalesce(sum(n) FILTER (WHERE status = 'missing_value'), 0)::BIGINT AS n_missing_value
FROM all_runs a LEFT JOIN runs r ON r.run_id = a.run_id LEFT JOIN tagged t ON t.run_id = a.run_id
GROUP BY a.run_id
