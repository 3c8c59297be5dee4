SELECT seq, topic, make_timestamp(epoch_us(observed_at)) AS observed_at, reason, value_json
FROM checked WHERE reason IS NOT NULL
