SELECT json_extract_string(value_json, '$.before.status') AS from_value,
  json_extract_string(value_json, '$.after.status') AS to_value, count(*) AS transitions
FROM feed WHERE type = 'update' AND db_name = 'shop' AND table_name = 'orders' GROUP BY ALL
