, events AS (
  SELECT db_name, table_name, value_json ->> '$.source.file' AS f, CAST(value_json ->> '$.source.pos' AS BIGINT) AS pos, count(*) AS n
  FROM feed WHERE op <> 'r' GROUP BY ALL
)
SELECT db_name, table_name, count(*) AS events, sum(n) AS row_count, max(n) AS max_rows,
  count(*) FILTER (WHERE n > 1) AS multi_row_events
FROM events GROUP BY db_name, table_name
