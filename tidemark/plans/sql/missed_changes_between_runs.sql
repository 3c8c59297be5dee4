, jobs AS (SELECT job_name, min(started_ms) AS first_start FROM runs GROUP BY job_name)
SELECT j.job_name, c.seq, c.db_name, c.table_name, c.es
FROM jobs j JOIN captured c ON c.es >= j.first_start
WHERE NOT EXISTS (
  SELECT 1 FROM runs r WHERE r.job_name = j.job_name AND c.es >= r.start_ms AND (r.stop_ms IS NULL OR c.es < r.stop_ms))
