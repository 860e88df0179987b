-- uses: numeric_values
WITH numbers AS (
    SELECT feature AS name, count(value)::DOUBLE AS "count", avg(value) AS mean, stddev_pop(value) AS std,
           min(value) AS "min", max(value) AS "max", quantile_cont(value, 0.1) AS q10,
           quantile_cont(value, 0.25) AS q25, median(value) AS q50, quantile_cont(value, 0.75) AS q75,
           quantile_cont(value, 0.9) AS q90, avg(missing::INT) AS missing_rate
    FROM numeric_values WHERE feed IS NULL GROUP BY feature
),
texts AS (
    SELECT feature, text FROM champion_contributions JOIN compared_rows USING (row_no)
    WHERE feed IS NULL AND kind = 'categorical'
)
SELECT name, statistic, observed
FROM numbers UNPIVOT INCLUDE NULLS (observed FOR statistic IN (COLUMNS(* EXCLUDE name)))
WHERE NOT if(name = 'review_score', statistic IN ('count', 'min', 'max', 'missing_rate'), statistic IN ('q10', 'q90'))
UNION ALL SELECT feature, 'share:' || text, count(*) / (SELECT count(*) FROM train) FROM texts GROUP BY feature, text
UNION ALL SELECT feature, 'missing_rate', avg((text IS NULL)::INT) FROM texts GROUP BY feature
UNION ALL SELECT 'review_score', 'predicted_review_rate', avg(flagged::INT) FROM champion_scores WHERE feed IS NULL
UNION ALL SELECT 'review_score', 'threshold', threshold FROM linear_models WHERE is_champion
UNION ALL SELECT '*', 'n_rows', count(*) FROM train
