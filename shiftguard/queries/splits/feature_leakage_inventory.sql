-- uses: train_inputs, vocabulary
WITH ranked AS (
    SELECT feature, x, requires_review AS y,
           rank() OVER (PARTITION BY feature ORDER BY x) + count(*) OVER (PARTITION BY feature, x) / 2 AS x_rank,
           rank() OVER (PARTITION BY feature ORDER BY y) + count(*) OVER (PARTITION BY feature, y) / 2 AS y_rank
    FROM train_inputs WHERE x IS NOT NULL
)
SELECT feature, 'numeric' AS kind, count(*) AS n_pairs, nullif(abs(corr(x, y)), 'nan') AS abs_pearson,
       nullif(abs(corr(x_rank, y_rank)), 'nan') AS abs_spearman,
       coalesce(count(*) FILTER (x = y) = (SELECT count(*) FROM train)
                OR count(*) >= 20 AND nullif(abs(corr(x, y)), 'nan') >= 0.98, false) AS suspect
FROM ranked GROUP BY feature
UNION ALL SELECT feature, 'categorical', NULL, NULL, NULL, false FROM vocabulary
UNION ALL SELECT name, 'excluded', NULL, NULL, NULL, name = 'requires_review'
FROM unnest(['shipment_id', 'event_date', 'generation_period', 'requires_review']) AS kept_out(name)
