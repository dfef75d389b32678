-- Expected result of latest_batch_id, stated in DuckDB SQL over the warehouse tables.
SELECT (SELECT batch_id FROM ingestion_runs ORDER BY run_started_at DESC, log_id DESC LIMIT 1) AS batch_id
