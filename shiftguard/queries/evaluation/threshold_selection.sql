-- uses: threshold_sweep
SELECT model_name, threshold, precision_positive, recall_positive, fbeta, feasible AS used_precision_constraint
FROM threshold_sweep
QUALIFY row_number() OVER (
    PARTITION BY model_name ORDER BY feasible DESC, fbeta DESC, recall_positive DESC, threshold) = 1
