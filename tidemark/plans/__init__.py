"""Runnable jobs and reports.  Each public function takes a Spark session and
the folder of feed tables and returns the job's result as a DataFrame."""
