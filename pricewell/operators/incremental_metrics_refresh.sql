-- Expected result of incremental_metrics_refresh, stated in DuckDB SQL over the warehouse tables.
WITH newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.*, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC, id DESC) AS rn
    FROM bars_raw r) t
  WHERE rn = 1), nd AS (
  SELECT *, CASE WHEN regexp_matches(substr(bar_time, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 THEN CAST(try_strptime(substr(bar_time, 1, 10), '%Y-%m-%d') AS DATE) END AS d
  FROM bar_downloads),
norm AS (
  SELECT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS symbol, d AS trade_date,
    CAST(round(try_cast(regexp_replace(open_text, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)), 4) AS DECIMAL(14,4)) AS open,
    CAST(round(try_cast(regexp_replace(high_text, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)), 4) AS DECIMAL(14,4)) AS high,
    CAST(round(try_cast(regexp_replace(low_text, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)), 4) AS DECIMAL(14,4)) AS low,
    CAST(round(try_cast(regexp_replace(close_text, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)), 4) AS DECIMAL(14,4)) AS close,
    CAST(trunc(try_cast(regexp_replace(volume_text, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS volume,
    batch_id, fetched_at
  FROM nd WHERE d IS NOT NULL AND close_text IS NOT NULL AND lower(regexp_replace(close_text, '^\s+|\s+$', '', 'g')) NOT IN ('nan', '+nan', '-nan')),
firsts AS (SELECT batch_id, min(fetched_at) AS first FROM bar_downloads GROUP BY 1),
cand AS (
  SELECT symbol, trade_date, open, high, low, close, volume, batch_id, TIMESTAMPTZ '1970-01-01 00:00:00+00' AS b, '' AS bid, TIMESTAMPTZ '1970-01-01 00:00:00+00' AS f FROM newest
  UNION ALL
  SELECT n.symbol, n.trade_date, n.open, n.high, n.low, n.close, n.volume, n.batch_id, f.first, n.batch_id, n.fetched_at FROM norm n JOIN firsts f ON f.batch_id = n.batch_id),
state AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY b DESC, bid DESC, f DESC,
      open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) AS rn FROM cand) t
  WHERE rn = 1), staged AS (
  SELECT s.stock_id, st.symbol, st.trade_date, st.open, st.high, st.low, st.close, coalesce(st.volume, 0) AS volume
  FROM state st JOIN stocks s ON s.symbol = st.symbol AND s.is_active
  WHERE (st.open > 0 AND st.high > 0 AND st.low > 0 AND st.close > 0 AND st.high >= st.low
     AND st.open BETWEEN st.low AND st.high AND st.close BETWEEN st.low AND st.high AND st.trade_date <= DATE '2026-03-10')),
m0 AS (
  SELECT *, CAST(close * 10000 AS HUGEINT) AS u,
         lag(CAST(close * 10000 AS HUGEINT)) OVER w AS p,
         lag(close) OVER w AS prev_close, lag(trade_date) OVER w AS prev_trade_date
  FROM staged WINDOW w AS (PARTITION BY stock_id ORDER BY trade_date)),
m1 AS (
  SELECT *, CASE WHEN p IS NULL OR p = 0 THEN NULL
                 ELSE sign(u - p) * ((2 * abs(u - p) * 1000000 + p) // (2 * p)) END AS r
  FROM m0),
m2 AS (
  SELECT *,
    sum(u) OVER w7 AS su7, count(u) OVER w7 AS nu7,
    sum(u) OVER w30 AS su30, count(u) OVER w30 AS nu30,
    sum(CAST(volume AS HUGEINT)) OVER w7 AS sv7, count(volume) OVER w7 AS nv7,
    count(r) OVER w7 AS nr, sum(r) OVER w7 AS s1, sum(r * r) OVER w7 AS s2
  FROM m1
  WINDOW w7 AS (PARTITION BY stock_id ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w30 AS (PARTITION BY stock_id ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)),
m3 AS (
  SELECT *, CASE WHEN nr >= 2 THEN (nr * s2 - s1 * s1) * 4 END AS dev4,
            CASE WHEN nr >= 2 THEN nr * (nr - 1) END AS den
  FROM m2),
m4 AS (
  SELECT *, CAST(round(sqrt(CAST(dev4 AS DOUBLE) / CAST(den * 4 AS DOUBLE))) AS HUGEINT) AS k0 FROM m3),
metrics AS (
  SELECT stock_id, symbol, trade_date, close, prev_close, prev_trade_date, volume,
    CAST(r * 0.0001 AS DECIMAL(10,4)) AS daily_return,
    CAST(((2 * su7 + nu7) // (2 * nu7)) * 0.0001 AS DECIMAL(14,4)) AS moving_avg_7d,
    CAST(((2 * su30 + nu30) // (2 * nu30)) * 0.0001 AS DECIMAL(14,4)) AS moving_avg_30d,
    CAST(CASE WHEN nr >= 2 THEN
      (CASE WHEN (2 * k0 + 1) * (2 * k0 + 1) * den <= dev4 THEN k0 + 1
            WHEN k0 > 0 AND (2 * k0 - 1) * (2 * k0 - 1) * den > dev4 THEN k0 - 1
            ELSE k0 END) * 0.0001 END AS DECIMAL(10,4)) AS volatility_7d,
    CAST(sign(sv7) * ((2 * abs(sv7) + nv7) // (2 * nv7)) AS BIGINT) AS volume_avg_7d
  FROM m4)
SELECT stock_id, trade_date, close, daily_return, moving_avg_7d, moving_avg_30d, volatility_7d, volume_avg_7d FROM metrics
WHERE stock_id IN (SELECT stock_id FROM stocks WHERE symbol IN (SELECT symbol FROM norm))
