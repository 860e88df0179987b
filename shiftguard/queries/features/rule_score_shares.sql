-- uses: rule_score_terms
WITH sizes AS (
    SELECT shipment_id, term, abs(x) AS size, greatest(sum(abs(x)) OVER (PARTITION BY shipment_id), 1e-12) AS whole,
           if(term IN ('high_ratio', 'sparse_docs', 'off_hours', 'discrep_tanh', 'long_history'),
              'additive', 'interaction') AS kind
    FROM rule_score_terms UNPIVOT (x FOR term IN (COLUMNS(* EXCLUDE (shipment_id, rule_score))))
)
SELECT coalesce(term, kind) AS name, sum(size) / count(DISTINCT shipment_id) AS mean_abs,
       sum(size / whole) / count(DISTINCT shipment_id) AS mean_share
FROM sizes
GROUP BY GROUPING SETS (term, kind)
