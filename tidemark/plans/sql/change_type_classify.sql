SELECT db_name, table_name, type, count(*) AS changes FROM feed GROUP BY db_name, table_name, type
