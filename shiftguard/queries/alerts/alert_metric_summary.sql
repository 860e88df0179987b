-- uses: alert_reasons
SELECT name, metric, count(*) AS n, avg(size) AS mean_value, median(size) AS p50, quantile_cont(size, 0.95) AS p95,
       quantile_cont(size, 0.99) AS p99, max(size) AS max_value,
       (SELECT count(*) FROM alert_reasons a WHERE a.name = m.name AND a.metric = m.metric) / max(n_complete)
           AS alert_rate
FROM stored_measures m WHERE isfinite(size)
GROUP BY name, metric
