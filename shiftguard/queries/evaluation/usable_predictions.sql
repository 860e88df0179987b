SELECT DISTINCT * FROM predictions WHERE y_true IN (0, 1) AND NOT isnan(y_prob) AND y_prob BETWEEN 0 AND 1
