SELECT fold, avg(recall)::DOUBLE AS balanced_accuracy FROM (
    SELECT fold, class, avg(CASE WHEN prediction = class THEN 1.0 ELSE 0.0 END) AS recall
    FROM scored GROUP BY fold, class)
GROUP BY fold
