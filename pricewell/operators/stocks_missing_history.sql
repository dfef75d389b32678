-- Expected result of stocks_missing_history, stated in DuckDB SQL over the warehouse tables.
SELECT s.stock_id, s.symbol, s.created_at,
  (SELECT count(*) FROM bars_raw r WHERE upper(regexp_replace(r.symbol, '^\s+|\s+$', '', 'g')) = upper(regexp_replace(s.symbol, '^\s+|\s+$', '', 'g'))) AS lookalike_rows
FROM stocks s WHERE s.is_active AND s.symbol NOT IN (SELECT symbol FROM bars_raw)
