SELECT 'samples' AS stage, (SELECT count(*) FROM universe) AS n
UNION ALL SELECT 'labels', (SELECT count(*) FROM labels)
UNION ALL SELECT 'labelled_samples', (SELECT count(*) FROM labelled)
UNION ALL SELECT 'features_read', (SELECT count(DISTINCT gene_id) FROM matrix)
UNION ALL SELECT 'features_nonzero', (SELECT count(DISTINCT gene_id) FROM matrix WHERE value > 0)
UNION ALL SELECT 'features_prevalent', (SELECT count(*) FROM prevalent)
UNION ALL SELECT 'features_logged', (SELECT count(*) FROM prevalent)
