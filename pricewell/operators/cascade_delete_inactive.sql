-- Expected result of cascade_delete_inactive, stated in DuckDB SQL over the warehouse tables.
SELECT user_id, stock_id, added_on FROM watch_entries WHERE stock_id NOT IN (SELECT stock_id FROM stocks WHERE NOT is_active)
