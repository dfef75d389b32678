-- Expected result of stuck_runs, stated in DuckDB SQL over the warehouse tables.
SELECT r.log_id, r.batch_id, r.run_started_at,
  (SELECT count(*) FROM bars_raw b WHERE b.batch_id = r.batch_id) AS landed_rows,
  (SELECT count(DISTINCT symbol) FROM bars_raw b WHERE b.batch_id = r.batch_id) AS landed_symbols
FROM ingestion_runs r WHERE r.status = 'RUNNING' OR r.run_ended_at IS NULL
