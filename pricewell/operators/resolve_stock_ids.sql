-- Expected result of resolve_stock_ids, stated in DuckDB SQL over the warehouse tables.
SELECT s.stock_id, r.* FROM bars_raw r JOIN stocks s ON s.symbol = r.symbol AND s.is_active
