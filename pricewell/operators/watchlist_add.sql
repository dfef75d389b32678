-- Expected result of watchlist_add, stated in DuckDB SQL over the warehouse tables.
WITH sym AS (SELECT upper(symbol) AS u, min(stock_id) AS stock_id FROM stocks GROUP BY 1),
we AS (SELECT DISTINCT user_id, stock_id FROM watch_entries),
rq AS (
  SELECT w.request_seq, w.user_id, lower(regexp_replace(w.action, '^\s+|\s+$', '', 'g')) AS action, s.stock_id, w.requested_at
  FROM watch_requests w LEFT JOIN sym s ON s.u = upper(regexp_replace(w.symbol_text, '^\s+|\s+$', '', 'g')) AND regexp_replace(w.symbol_text, '^\s+|\s+$', '', 'g') <> ''),
adds AS (SELECT *, row_number() OVER (PARTITION BY user_id, stock_id ORDER BY request_seq) AS n FROM rq WHERE action = 'add')
SELECT request_seq, user_id, stock_id,
  CASE WHEN stock_id IS NULL THEN 'unknown'
       WHEN EXISTS (SELECT 1 FROM we WHERE we.user_id = adds.user_id AND we.stock_id = adds.stock_id) OR n > 1 THEN 'already_present'
       ELSE 'added' END AS outcome
FROM adds
