SELECT g.gene_id, list(CASE WHEN m.sample_id IS NULL THEN 0 ELSE m.value END ORDER BY u.sample_id) AS vals
FROM (SELECT DISTINCT gene_id FROM matrix) g CROSS JOIN universe u
LEFT JOIN matrix m ON m.gene_id = g.gene_id AND m.sample_id = u.sample_id
GROUP BY g.gene_id
