SELECT endpoint, (received_at AT TIME ZONE 'UTC')::DATE AS request_date, count(*) AS n,
       avg(latency_ms) AS latency_mean_ms, quantile_cont(latency_ms, 0.5) AS latency_p50_ms,
       quantile_cont(latency_ms, 0.95) AS latency_p95_ms, quantile_cont(latency_ms, 0.99) AS latency_p99_ms
FROM (SELECT DISTINCT * FROM score_requests WHERE isfinite(latency_ms) AND latency_ms >= 0)
GROUP BY ALL
