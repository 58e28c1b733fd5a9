-- uses: split_views
SELECT sample_id, class, fold FROM folds
