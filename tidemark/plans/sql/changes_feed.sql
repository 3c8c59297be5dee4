-- The change feed over the landed messages, for DuckDB with the feed tables as views:
-- checked (non-tombstone, non-heartbeat rows with their reject reason), feed (valid changes,
-- one per seq, earliest landing) and captured (feed rows the capture allow-lists take).
WITH msgs AS (
  SELECT seq, topic, key_json, value_json, observed_at
  FROM change_log
  WHERE value_json IS NOT NULL AND NOT starts_with(topic, '__debezium-heartbeat.')
), checked AS (
  SELECT *, CASE
    WHEN NOT coalesce(json_valid(value_json), false) OR json_type(value_json) <> 'OBJECT' THEN 'bad_json'
    WHEN coalesce(json_type(value_json, '$.source'), '') <> 'OBJECT' THEN 'no_source'
    WHEN coalesce(json_type(value_json, '$.source.db'), '') <> 'VARCHAR'
      OR coalesce(json_type(value_json, '$.source.table'), '') <> 'VARCHAR'
      OR coalesce(json_type(value_json, '$.source.ts_ms'), '') NOT IN ('BIGINT', 'UBIGINT')
      OR coalesce(json_type(value_json, '$.ts_ms'), '') NOT IN ('BIGINT', 'UBIGINT') THEN 'bad_source'
    WHEN coalesce(json_type(value_json, '$.op'), '') <> 'VARCHAR'
      OR (value_json ->> '$.op') NOT IN ('c', 'u', 'd', 'r') THEN 'bad_op'
  END AS reason
  FROM msgs
), feed AS (
  SELECT
    seq, topic, key_json, value_json, observed_at,
    value_json ->> '$.source.db' AS db_name,
    value_json ->> '$.source.table' AS table_name,
    CAST(value_json ->> '$.source.ts_ms' AS BIGINT) AS es,
    CAST(value_json ->> '$.ts_ms' AS BIGINT) AS ts,
    value_json ->> '$.op' AS op,
    CASE value_json ->> '$.op' WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' WHEN 'r' THEN 'read' END AS type,
    CASE WHEN key_json IS NOT NULL THEN json_keys(key_json) END AS pk_names,
    CASE WHEN key_json IS NOT NULL THEN array_to_string(
      list_transform(json_keys(key_json),
        lambda k: k || '=' || coalesce(json_extract_string(key_json, '$."' || k || '"'), 'null') || '|'), '')
    END AS key,
    (epoch_us(observed_at) // 1000) - CAST(value_json ->> '$.source.ts_ms' AS BIGINT) AS delay_ms
  FROM checked
  WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY observed_at, key_json IS NULL, topic, key_json, md5(value_json)) = 1
), db_patterns AS (
  SELECT unnest(string_split(config_value, ',')) AS pat FROM capture_config WHERE config_key = 'capture.database.list'
), table_patterns AS (
  SELECT unnest(string_split(config_value, ',')) AS pat FROM capture_config WHERE config_key = 'capture.table.list'
), captured AS (
  SELECT * FROM feed f
  WHERE EXISTS (SELECT 1 FROM db_patterns p WHERE p.pat <> '' AND regexp_full_match(f.db_name, p.pat))
    AND EXISTS (SELECT 1 FROM table_patterns p WHERE p.pat <> '' AND regexp_full_match(f.db_name || '.' || f.table_name, p.pat))
)
