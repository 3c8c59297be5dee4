SELECT seq, min(topic) AS topic, count(*) AS copies,
  make_timestamp(epoch_us(min(observed_at))) AS first_observed, make_timestamp(epoch_us(max(observed_at))) AS last_observed,
  (epoch_us(max(observed_at)) - epoch_us(min(observed_at))) // 1000 AS spread_ms
FROM change_log WHERE value_json IS NOT NULL GROUP BY seq, value_json HAVING count(*) > 1
