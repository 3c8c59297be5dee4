, ranked AS (
  SELECT db_name, delay_ms, row_number() OVER (PARTITION BY db_name ORDER BY delay_ms) AS r, count(*) OVER (PARTITION BY db_name) AS n
  FROM captured
)
SELECT db_name, max(n) AS changes,
  max(delay_ms) FILTER (WHERE r = greatest(1, ceil(0.50 * n))) AS p50_ms,
  max(delay_ms) FILTER (WHERE r = greatest(1, ceil(0.95 * n))) AS p95_ms,
  max(delay_ms) FILTER (WHERE r = greatest(1, ceil(0.99 * n))) AS p99_ms,
  max(delay_ms) AS max_ms
FROM ranked GROUP BY db_name
