-- uses: champion_scores, review_outcome_upsert
WITH labelled AS (
    SELECT feed, batch_no, review_score, flagged::INT AS flag, requires_review AS label,
           if(count(*) OVER (PARTITION BY feed, batch_no) >= 50, requires_review, NULL) AS y
    FROM champion_scores LEFT JOIN review_outcome_upsert USING (shipment_id) WHERE feed IS NOT NULL
),
ranked AS (
    SELECT *, avg(y) OVER (PARTITION BY feed, batch_no ORDER BY review_score DESC) AS precision_there,
           sum(1 - y) OVER (PARTITION BY feed, batch_no ORDER BY review_score)
               - sum(1 - y) OVER (PARTITION BY feed, batch_no, review_score) / 2 AS beaten
    FROM labelled
)
SELECT feed, batch_no, count(*) AS batch_size, count(label) AS n_labelled, avg(y) AS positive_rate,
       1000 * avg(flag) FILTER (y IS NOT NULL) AS review_workload_per_1000,
       sum(y * flag) / greatest(sum(flag) FILTER (y IS NOT NULL), 1) AS precision_positive,
       sum(y * flag) / greatest(sum(y), 1) AS recall_positive,
       2 * sum(y * flag) / greatest(sum(y + flag), 1) AS f1_positive, avg(precision_there) FILTER (y = 1) AS pr_auc,
       avg(beaten) FILTER (y = 1) / nullif(sum(1 - y), 0) AS roc_auc, avg((review_score - y) ** 2) AS brier_score
FROM ranked
GROUP BY ALL
