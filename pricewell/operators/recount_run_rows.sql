-- Expected result of recount_run_rows, stated in DuckDB SQL over the warehouse tables.
WITH l AS (SELECT batch_id, count(DISTINCT id) AS n FROM bars_raw GROUP BY 1)
SELECT r.log_id, r.batch_id, r.rows_inserted AS rows_reported, coalesce(l.n, 0) AS rows_landed,
  coalesce(r.rows_inserted <> coalesce(l.n, 0), true) AS differs
FROM ingestion_runs r LEFT JOIN l ON l.batch_id = r.batch_id
