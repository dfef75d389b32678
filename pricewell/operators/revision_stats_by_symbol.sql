-- Expected result of revision_stats_by_symbol, stated in DuckDB SQL over the warehouse tables.
WITH d AS (SELECT DISTINCT ON (id) * FROM bars_raw),
k AS (SELECT symbol, trade_date, count(*) AS ids,
        arg_max(close, (ingested_at, id)) AS newest_close, arg_min(close, (ingested_at, id)) AS first_close,
        max((ingested_at, id)) AS nk, min((ingested_at, id)) AS fk
      FROM d GROUP BY 1, 2),
c AS (SELECT k.*, (SELECT close FROM d WHERE d.symbol = k.symbol AND d.trade_date = k.trade_date AND (d.ingested_at, d.id) = k.nk) AS nc,
             (SELECT close FROM d WHERE d.symbol = k.symbol AND d.trade_date = k.trade_date AND (d.ingested_at, d.id) = k.fk) AS fc FROM k)
SELECT symbol, count(*) AS bars, CAST(sum(ids) AS BIGINT) AS landings, count(*) FILTER (WHERE ids >= 2) AS revised_bars,
       count(*) FILTER (WHERE nc IS DISTINCT FROM fc) AS changed_bars
FROM c GROUP BY symbol
