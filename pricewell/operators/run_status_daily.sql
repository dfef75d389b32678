-- Expected result of run_status_daily, stated in DuckDB SQL over the warehouse tables.
SELECT (DATE '1970-01-01' + CAST(floor(epoch_us(run_started_at) / 86400000000) AS INTEGER)) AS run_date, count(*) AS runs,
  count(*) FILTER (WHERE status = 'SUCCESS') AS success, count(*) FILTER (WHERE status = 'PARTIAL') AS partial,
  count(*) FILTER (WHERE status = 'FAILED') AS failed, count(*) FILTER (WHERE status = 'RUNNING') AS running,
  CAST(coalesce(sum(symbols_failed), 0) AS BIGINT) AS symbols_failed, CAST(coalesce(sum(rows_inserted), 0) AS BIGINT) AS rows_reported
FROM ingestion_runs GROUP BY 1
