-- uses: checked_cells
SELECT column_name, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing, n_missing / n_rows AS missing_rate,
       count(DISTINCT coalesce((number + 0)::VARCHAR, text)) FILTER (NOT missing) AS n_distinct,
       count(*) FILTER (broken) AS n_violations,
       min(number) FILTER (isfinite(number)) AS min_value, max(number) FILTER (isfinite(number)) AS max_value
FROM checked_cells
GROUP BY column_name
