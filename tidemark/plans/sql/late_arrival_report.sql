SELECT db_name, date_trunc('hour', make_timestamp(es * 1000)) AS hour_start, count(*) AS changes,
  count(*) FILTER (WHERE delay_ms > 60000) AS late, count(*) FILTER (WHERE delay_ms < 0) AS early,
  max(delay_ms) AS max_delay_ms
FROM feed GROUP BY ALL
