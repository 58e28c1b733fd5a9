-- uses: split_views
, codes AS (SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS class
            FROM (SELECT DISTINCT label FROM labelled))
SELECT s.split, c.class, c.label,
       (SELECT count(*) FROM holdout h WHERE h.split = s.split AND h.class = c.class) AS n
FROM (SELECT 'train' AS split UNION ALL SELECT 'test') s CROSS JOIN codes c
