-- uses: split_views
SELECT sample_id, class, CASE WHEN fold = 0 THEN 'test' ELSE 'train' END AS role FROM folds
