-- Expected result of check_not_null, stated in DuckDB SQL over the warehouse tables.
WITH newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.*, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC, id DESC) AS rn
    FROM bars_raw r) t
  WHERE rn = 1),
staged AS (
  SELECT s.stock_id, n.symbol, n.trade_date, n.open, n.high, n.low, n.close,
         coalesce(n.volume, 0) AS volume, n.ingested_at
  FROM newest n JOIN stocks s ON s.symbol = n.symbol AND s.is_active
  WHERE (n.open > 0 AND n.high > 0 AND n.low > 0 AND n.close > 0 AND n.high >= n.low
     AND n.open BETWEEN n.low AND n.high AND n.close BETWEEN n.low AND n.high AND n.trade_date <= DATE '2026-03-10')),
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
SELECT 'bars_raw' AS target, c AS column_name, n AS null_count FROM (
  SELECT unnest(['symbol','trade_date','open','high','low','close','volume']) AS c,
         unnest([count(*) - count(symbol), count(*) - count(trade_date), count(*) - count(open), count(*) - count(high),
                 count(*) - count(low), count(*) - count(close), count(*) - count(volume)]) AS n FROM bars_raw)
UNION ALL SELECT 'stocks', 'stock_id', (SELECT count(*) - count(stock_id) FROM stocks)
UNION ALL SELECT 'stocks', 'symbol', (SELECT count(*) - count(symbol) FROM stocks)
UNION ALL SELECT 'daily_prices', 'stock_id', (SELECT count(*) - count(stock_id) FROM staged)
UNION ALL SELECT 'daily_prices', 'trade_date', (SELECT count(*) - count(trade_date) FROM staged)
UNION ALL SELECT 'daily_prices', 'close', (SELECT count(*) - count(close) FROM staged)
UNION ALL SELECT 'stock_metrics', 'stock_id', (SELECT count(*) - count(stock_id) FROM metrics)
UNION ALL SELECT 'stock_metrics', 'trade_date', (SELECT count(*) - count(trade_date) FROM metrics)
UNION ALL SELECT 'stock_metrics', 'moving_avg_7d', (SELECT count(*) - count(moving_avg_7d) FROM metrics)
