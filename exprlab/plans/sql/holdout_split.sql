-- uses: split_views
SELECT sample_id, class, split FROM holdout
