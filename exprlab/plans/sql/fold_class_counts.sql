, counts AS (SELECT class, count(*) AS n_c FROM labelled GROUP BY class),
offsets AS (SELECT class, n_c, coalesce(sum(n_c) OVER (ORDER BY class ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off FROM counts),
ranks AS (SELECT o.class, o.off, r.i FROM offsets o, range(0, o.n_c) r(i))
SELECT f.fold::INTEGER AS fold, c.class,
       (SELECT count(*) FROM ranks r WHERE r.class = c.class AND (r.off + r.i) % 5 = f.fold) AS n
FROM range(5) f(fold) CROSS JOIN counts c
