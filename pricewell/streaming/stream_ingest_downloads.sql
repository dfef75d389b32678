-- Expected result of stream_ingest_downloads, stated in DuckDB SQL over the warehouse tables.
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
  WHERE rn = 1)
SELECT symbol, trade_date, open, high, low, close, volume, batch_id FROM state
