-- Expected result of check_unique, stated in DuckDB SQL over the warehouse tables.
SELECT 'stocks' AS target, 'stock_id' AS column_name, (SELECT count(*) FROM (SELECT stock_id FROM stocks WHERE stock_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) t) AS duplicated_values
UNION ALL SELECT 'stocks', 'symbol', (SELECT count(*) FROM (SELECT symbol FROM stocks WHERE symbol IS NOT NULL GROUP BY 1 HAVING count(*) > 1) t)
UNION ALL SELECT 'listing_seed', 'symbol', (SELECT count(*) FROM (SELECT symbol FROM listing_seed WHERE symbol IS NOT NULL GROUP BY 1 HAVING count(*) > 1) t)
