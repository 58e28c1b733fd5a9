-- uses: split_views
SELECT sample_id, class,
       CASE WHEN class = 1
            THEN (SELECT n_c FROM train_counts WHERE class = 0) / (SELECT n_c FROM train_counts WHERE class = 1)::DOUBLE
            ELSE 1.0 END AS weight
FROM holdout WHERE split = 'train'
