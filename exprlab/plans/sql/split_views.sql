-- Holdout split and stratified folds of the labelled samples (continues
-- study_views): within each class samples are ordered by md5('42:' || sample_id).
, class_counts AS (SELECT class, count(*) AS n_c FROM labelled GROUP BY class),
split_total AS (
    SELECT sum(n_c) AS n, ceil(0.2::DOUBLE * sum(n_c))::BIGINT AS n_test FROM class_counts),
quota_floor AS (
    SELECT c.class, (c.n_c * (t.n - t.n_test)) // t.n AS q,
           (c.n_c * (t.n - t.n_test)) % t.n AS rem, t.n - t.n_test AS n_train
    FROM class_counts c CROSS JOIN split_total t),
quota AS (
    SELECT class, q + CASE WHEN row_number() OVER (ORDER BY rem DESC, class)
                               <= n_train - sum(q) OVER () THEN 1 ELSE 0 END AS quota
    FROM quota_floor),
ranked AS (
    SELECT sample_id, class,
           row_number() OVER (PARTITION BY class ORDER BY md5('42:' || sample_id), sample_id) - 1 AS r
    FROM labelled),
holdout AS (
    SELECT r.sample_id, r.class, CASE WHEN r.r < q.quota THEN 'train' ELSE 'test' END AS split
    FROM ranked r JOIN quota q USING (class)),
class_offsets AS (
    SELECT class, coalesce(sum(n_c) OVER (ORDER BY class ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
    FROM class_counts),
folds AS (
    SELECT r.sample_id, r.class, ((o.off + r.r) % 5)::INTEGER AS fold
    FROM ranked r JOIN class_offsets o USING (class)),
train_counts AS (
    SELECT class, count(*) AS n_c FROM holdout WHERE split = 'train' GROUP BY class)
