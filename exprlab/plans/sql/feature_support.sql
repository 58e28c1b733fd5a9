SELECT gene_id AS feature_id, count(*) FILTER (WHERE value > 1) AS n_above,
       (SELECT n FROM n_universe) AS n_samples,
       count(*) FILTER (WHERE value > 1) / (SELECT n FROM n_universe)::DOUBLE AS share
FROM matrix GROUP BY gene_id
