-- Expected result of quality_tally, stated in DuckDB SQL over the warehouse tables.
WITH r AS (SELECT * FROM (
  SELECT *, row_number() OVER (ORDER BY passed ASC, severity ASC, check_name ASC, checked_at DESC, check_id DESC) AS rank
  FROM quality_results WHERE batch_id = (SELECT batch_id FROM quality_results WHERE batch_id IS NOT NULL ORDER BY checked_at DESC, check_id DESC LIMIT 1)) t WHERE rank <= 50)
SELECT (SELECT batch_id FROM quality_results WHERE batch_id IS NOT NULL ORDER BY checked_at DESC, check_id DESC LIMIT 1) AS batch_id, count(*) AS total, count(*) FILTER (WHERE passed) AS passed, count(*) FILTER (WHERE NOT passed) AS failed FROM r
