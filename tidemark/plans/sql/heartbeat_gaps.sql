, stamps AS (
  SELECT DISTINCT CAST(value_json ->> '$.ts_ms' AS BIGINT) AS t FROM change_log
  WHERE starts_with(topic, '__debezium-heartbeat.') AND value_json IS NOT NULL AND coalesce(json_valid(value_json), false)
    AND json_type(value_json) = 'OBJECT' AND json_type(value_json, '$.ts_ms') IN ('BIGINT', 'UBIGINT')
), pairs AS (SELECT lag(t) OVER (ORDER BY t) AS gap_start, t AS gap_end FROM stamps)
SELECT gap_start, gap_end, gap_end - gap_start AS gap_ms FROM pairs WHERE gap_end - gap_start > 120000
