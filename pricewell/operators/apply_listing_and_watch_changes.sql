-- Expected result of apply_listing_and_watch_changes, stated in DuckDB SQL over the warehouse tables.
WITH first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY seed_pos) AS rn FROM listing_seed) t WHERE rn = 1),
new AS (SELECT * FROM first WHERE symbol NOT IN (SELECT symbol FROM stocks)),
seeded AS (
  SELECT stock_id, symbol, company_name, sector, exchange, is_active, created_at FROM stocks
  UNION ALL
SELECT (SELECT max(stock_id) FROM stocks) + row_number() OVER (ORDER BY symbol), symbol, company_name, sector,
       coalesce(exchange, 'NSE'), true, TIMESTAMPTZ '2026-03-10 14:00:00+00' FROM new),
sym AS (SELECT upper(symbol) AS u, min(stock_id) AS stock_id FROM seeded GROUP BY 1),
we AS (SELECT user_id, stock_id, min(added_on) AS added_on FROM watch_entries GROUP BY 1, 2),
rq AS (
  SELECT w.request_seq, w.user_id, lower(regexp_replace(w.action, '^\s+|\s+$', '', 'g')) AS action, s.stock_id, w.requested_at
  FROM watch_requests w JOIN sym s ON s.u = upper(regexp_replace(w.symbol_text, '^\s+|\s+$', '', 'g')) AND regexp_replace(w.symbol_text, '^\s+|\s+$', '', 'g') <> ''
  WHERE lower(regexp_replace(w.action, '^\s+|\s+$', '', 'g')) IN ('add', 'remove')),
ev AS (
  SELECT rq.*, lag(action) OVER (PARTITION BY user_id, stock_id ORDER BY request_seq) AS prev_action,
    EXISTS (SELECT 1 FROM we WHERE we.user_id = rq.user_id AND we.stock_id = rq.stock_id) AS was_present
  FROM rq),
ev2 AS (SELECT *, CASE WHEN prev_action IS NULL THEN was_present ELSE prev_action = 'add' END AS present_before FROM ev),
fin AS (
  SELECT user_id, stock_id, arg_max(action, request_seq) AS last_action,
    arg_max(requested_at, request_seq) FILTER (WHERE action = 'add' AND NOT present_before) AS inserted_on
  FROM ev2 GROUP BY 1, 2),
final AS (
  SELECT coalesce(w.user_id, f.user_id) AS user_id, coalesce(w.stock_id, f.stock_id) AS stock_id,
    coalesce(f.inserted_on, w.added_on) AS added_on,
    CASE WHEN f.last_action IS NULL THEN w.added_on IS NOT NULL ELSE f.last_action = 'add' END AS present
  FROM we w FULL OUTER JOIN fin f ON f.user_id = w.user_id AND f.stock_id = w.stock_id)
SELECT user_id, stock_id, added_on FROM final WHERE present
