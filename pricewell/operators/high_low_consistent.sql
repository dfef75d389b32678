-- Expected result of high_low_consistent, stated in DuckDB SQL over the warehouse tables.
WITH newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.*, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC, id DESC) AS rn
    FROM bars_raw r) t
  WHERE rn = 1)
SELECT 'high_low_consistent' AS check_name, CAST((SELECT count(*) FROM newest WHERE high < low OR open < low OR open > high OR close < low OR close > high) AS BIGINT) AS failed_records, CAST((SELECT count(*) FROM newest WHERE high < low OR open < low OR open > high OR close < low OR close > high) AS BIGINT) = 0 AS passed
