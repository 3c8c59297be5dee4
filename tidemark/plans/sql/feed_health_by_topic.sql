, per_topic AS (
  SELECT topic, count(*) AS row_count, count(*) FILTER (WHERE value_json IS NULL) AS tombstones,
    count(*) FILTER (WHERE value_json IS NOT NULL AND starts_with(topic, '__debezium-heartbeat.')) AS heartbeats
  FROM change_log GROUP BY topic
), rejected AS (SELECT topic, count(*) AS rejected FROM checked WHERE reason IS NOT NULL GROUP BY topic),
valid AS (SELECT topic, count(*) AS valid, count(DISTINCT seq) AS distinct_changes FROM checked WHERE reason IS NULL GROUP BY topic)
SELECT p.topic, row_count, tombstones, heartbeats, coalesce(rejected, 0) AS rejected, coalesce(valid, 0) AS valid,
  coalesce(distinct_changes, 0) AS distinct_changes, coalesce(valid, 0) - coalesce(distinct_changes, 0) AS repeated
FROM per_topic p LEFT JOIN rejected r ON p.topic = r.topic LEFT JOIN valid v ON p.topic = v.topic
