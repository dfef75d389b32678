-- Expected result of prices_positive, stated in DuckDB SQL over the warehouse tables.
WITH newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.*, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC, id DESC) AS rn
    FROM bars_raw r) t
  WHERE rn = 1)
SELECT 'prices_positive' AS check_name, CAST((SELECT count(*) FROM newest WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) AS BIGINT) AS failed_records, CAST((SELECT count(*) FROM newest WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) AS BIGINT) = 0 AS passed
