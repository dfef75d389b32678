-- Expected result of no_future_dates, stated in DuckDB SQL over the warehouse tables.
WITH newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.*, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC, id DESC) AS rn
    FROM bars_raw r) t
  WHERE rn = 1)
SELECT 'no_future_dates' AS check_name, CAST((SELECT count(*) FROM newest WHERE trade_date > DATE '2026-03-10') AS BIGINT) AS failed_records, CAST((SELECT count(*) FROM newest WHERE trade_date > DATE '2026-03-10') AS BIGINT) = 0 AS passed
