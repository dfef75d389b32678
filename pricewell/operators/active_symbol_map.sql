-- Expected result of active_symbol_map, stated in DuckDB SQL over the warehouse tables.
SELECT symbol, stock_id FROM stocks WHERE is_active
