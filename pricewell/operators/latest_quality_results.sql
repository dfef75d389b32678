-- Expected result of latest_quality_results, stated in DuckDB SQL over the warehouse tables.
SELECT CAST(rank AS INTEGER) AS rank, check_id, batch_id, check_name, check_target, failed_records, severity, passed, details, checked_at FROM (
  SELECT *, row_number() OVER (ORDER BY passed ASC, severity ASC, check_name ASC, checked_at DESC, check_id DESC) AS rank
  FROM quality_results WHERE batch_id = (SELECT batch_id FROM quality_results WHERE batch_id IS NOT NULL ORDER BY checked_at DESC, check_id DESC LIMIT 1)) t WHERE rank <= 50
