-- Expected result of no_duplicate_prices, stated in DuckDB SQL over the warehouse tables.
SELECT 'no_duplicate_prices' AS check_name, CAST((SELECT count(*) FROM (SELECT symbol, trade_date FROM bars_raw GROUP BY 1, 2 HAVING count(*) > 1) t) AS BIGINT) AS failed_records, CAST((SELECT count(*) FROM (SELECT symbol, trade_date FROM bars_raw GROUP BY 1, 2 HAVING count(*) > 1) t) AS BIGINT) = 0 AS passed
