SELECT fold, avg(-(CASE WHEN class = 1 THEN ln(p) ELSE ln(1 - p) END)) AS log_loss FROM (
    SELECT fold, class, least(greatest(score, 1e-15), 1 - 1e-15) AS p FROM scored)
GROUP BY fold
