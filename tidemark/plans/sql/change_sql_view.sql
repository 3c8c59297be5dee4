SELECT db_name, table_name, type, count(*) AS changes, min(es) AS first_es, max(es) AS last_es, count(DISTINCT key) AS keys
FROM captured GROUP BY db_name, table_name, type
