-- uses: load_views
SELECT p.run_id, p.sample_id, p.gene_id, p.tpm, p.read_count, p.loaded_at, p.winner_tpm,
       c.run_id IS NOT NULL AS in_matrix, p.n
FROM placed p LEFT JOIN chosen c USING (sample_id, run_id)
WHERE p.place > 1 AND p.loaded_at = p.last_load
