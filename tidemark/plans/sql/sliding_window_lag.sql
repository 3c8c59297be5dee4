, starts AS (
  SELECT db_name, delay_ms, ((epoch_us(observed_at) // 1000) // 10000) * 10000 - k * 10000 AS w
  FROM captured, range(0, 6) AS t(k)
)
SELECT make_timestamp(w * 1000) AS window_start, db_name, count(*) AS changes, avg(delay_ms) AS avg_delay_ms, max(delay_ms) AS max_delay_ms
FROM starts GROUP BY w, db_name
