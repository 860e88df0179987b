-- uses: confusion_grid
WITH classes AS (
    SELECT model_name, fold, entry, hits + misses AS support, hits / greatest(hits + wrong, 1) AS class_precision,
           hits / greatest(support, 1) AS class_recall, 2 * hits / greatest(2 * hits + wrong + misses, 1) AS class_f1
    FROM (SELECT model_name, fold, unnest(['0', '1']) AS entry, unnest([tn, tp]) AS hits, unnest([fn, fp]) AS wrong,
                 unnest([fp, fn]) AS misses
          FROM confusion_grid WHERE k = 20)
)
SELECT * FROM classes
UNION ALL
SELECT model_name, fold, 'macro', sum(support)::BIGINT, avg(COLUMNS('^class_')) FROM classes GROUP BY ALL
UNION ALL
SELECT model_name, fold, 'weighted', sum(support)::BIGINT, sum(COLUMNS('^class_') * support) / sum(support)
FROM classes GROUP BY ALL
