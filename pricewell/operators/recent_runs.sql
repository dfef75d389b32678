-- Expected result of recent_runs, stated in DuckDB SQL over the warehouse tables.
SELECT CAST(rank AS INTEGER) AS rank, log_id, batch_id, run_started_at, run_ended_at, symbols_total, symbols_ok, symbols_failed, rows_inserted, status, message,
  CAST(CASE WHEN run_ended_at IS NOT NULL THEN sign(epoch_us(run_ended_at) - epoch_us(run_started_at)) * ((2 * abs(epoch_us(run_ended_at) - epoch_us(run_started_at)) + 1000000) // 2000000) END AS INTEGER) AS duration_seconds
FROM (SELECT *, row_number() OVER (ORDER BY run_started_at DESC, log_id DESC) AS rank FROM ingestion_runs) t WHERE rank <= 10
