-- Expected result of stock_watch_popularity, stated in DuckDB SQL over the warehouse tables.
WITH c AS (SELECT stock_id, count(*) AS watchers FROM (SELECT DISTINCT user_id, stock_id FROM watch_entries) t GROUP BY 1)
SELECT s.stock_id, s.symbol, c.watchers, CAST(row_number() OVER (ORDER BY c.watchers DESC, s.symbol ASC) AS INTEGER) AS rank
FROM c JOIN stocks s ON s.stock_id = c.stock_id
