, counts AS (SELECT db_name, table_name, key, count(*) AS changes FROM feed WHERE key IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, changes / sum(changes) OVER () AS share, CAST(rank() OVER (ORDER BY changes DESC) AS INTEGER) AS rank FROM counts
)
SELECT db_name, table_name, key, changes, share, rank FROM ranked WHERE rank <= 10
