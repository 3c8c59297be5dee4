SELECT db_name, count(*) AS changes, avg(ts - es) AS avg_read_ms, max(ts - es) AS max_read_ms,
  avg((epoch_us(observed_at) // 1000) - ts) AS avg_land_ms, max((epoch_us(observed_at) // 1000) - ts) AS max_land_ms,
  count(*) FILTER (WHERE (epoch_us(observed_at) // 1000) - ts < 0) AS negative_land
FROM captured GROUP BY db_name
