-- Expected result of run_summary, stated in DuckDB SQL over the warehouse tables.
WITH q AS (SELECT batch_id, count(*) AS checks_total, count(*) FILTER (WHERE passed) AS checks_passed,
  count(*) FILTER (WHERE NOT passed AND severity = 'ERROR') AS errors, count(*) FILTER (WHERE NOT passed AND severity = 'WARN') AS warnings
  FROM quality_results WHERE batch_id IS NOT NULL GROUP BY 1)
SELECT r.log_id, r.batch_id, r.status, r.symbols_total, r.symbols_ok, r.symbols_failed, r.rows_inserted,
  coalesce(q.checks_total, 0) AS checks_total, coalesce(q.checks_passed, 0) AS checks_passed,
  coalesce(q.errors, 0) AS errors, coalesce(q.warnings, 0) AS warnings
FROM ingestion_runs r LEFT JOIN q ON q.batch_id = r.batch_id
