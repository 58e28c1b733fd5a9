SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS class, count AS n
FROM (SELECT label, count(*) AS count FROM labelled GROUP BY label)
