SELECT key, count(DISTINCT db_name || '.' || table_name) AS tables,
  list_sort(list(DISTINCT db_name || '.' || table_name)) AS table_names, count(*) AS changes
FROM feed WHERE key IS NOT NULL GROUP BY key HAVING count(DISTINCT db_name || '.' || table_name) > 1
