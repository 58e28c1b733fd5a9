-- uses: split_views
SELECT h.sample_id, h.class,
       (SELECT sum(n_c) FROM train_counts) / ((SELECT count(*) FROM train_counts) * t.n_c)::DOUBLE AS weight
FROM holdout h JOIN train_counts t USING (class) WHERE h.split = 'train'
