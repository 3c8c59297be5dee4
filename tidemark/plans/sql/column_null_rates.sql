, cells AS (
  SELECT db_name, table_name, unnest(json_keys(value_json -> '$.after')) AS column_name, value_json -> '$.after' AS img
  FROM feed WHERE json_type(value_json, '$.after') = 'OBJECT'
)
SELECT db_name, table_name, column_name, count(*) AS present,
  count(*) FILTER (WHERE json_type(img, '$."' || column_name || '"') = 'NULL') AS nulls,
  count(*) FILTER (WHERE json_type(img, '$."' || column_name || '"') = 'NULL') / count(*) AS null_rate
FROM cells GROUP BY ALL
