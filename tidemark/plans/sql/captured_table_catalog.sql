, flags AS (
  SELECT db_name, table_name, count(*) AS changes,
    EXISTS (SELECT 1 FROM db_patterns p WHERE p.pat <> '' AND regexp_full_match(f.db_name, p.pat)) AS db_allowed,
    EXISTS (SELECT 1 FROM table_patterns p WHERE p.pat <> '' AND regexp_full_match(f.db_name || '.' || f.table_name, p.pat)) AS table_allowed
  FROM feed f GROUP BY db_name, table_name
)
SELECT db_name, table_name, db_allowed, table_allowed, db_allowed AND table_allowed AS captured, changes FROM flags
