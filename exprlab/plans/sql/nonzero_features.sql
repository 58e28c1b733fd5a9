SELECT gene_id AS feature_id, count(*) FILTER (WHERE value > 0) AS n_positive
FROM matrix GROUP BY gene_id HAVING count(*) FILTER (WHERE value > 0) > 0
