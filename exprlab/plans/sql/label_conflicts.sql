, per_sample AS (
    SELECT sample_id,
           coalesce(list_sort(list(DISTINCT label) FILTER (WHERE label IS NOT NULL)), []::VARCHAR[]) AS labels,
           count(*) AS n_rows
    FROM cleaned GROUP BY sample_id)
SELECT sample_id,
       CASE WHEN len(labels) = 0 THEN 'unlabelled' ELSE 'conflicting' END AS problem,
       labels, n_rows
FROM per_sample WHERE len(labels) <> 1
UNION ALL
SELECT sample_id, 'no_metadata', []::VARCHAR[], 0::BIGINT FROM universe
WHERE sample_id NOT IN (SELECT sample_id FROM samples)
