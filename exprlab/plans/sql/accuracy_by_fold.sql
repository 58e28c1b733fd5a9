SELECT fold, count(*) AS n, avg(CASE WHEN prediction = class THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy
FROM scored GROUP BY fold
