, runs AS (
  SELECT run_id, job_name, (epoch_us(started_at) // 1000) AS started_ms, (epoch_us(stopped_at) // 1000) AS stop_ms,
    CASE WHEN startup_mode = 'checkpoint'
      THEN coalesce(lag((epoch_us(stopped_at) // 1000)) OVER (PARTITION BY job_name ORDER BY started_at, run_id), (epoch_us(started_at) // 1000))
      ELSE (epoch_us(started_at) // 1000) END AS start_ms
  FROM connector_runs
)
