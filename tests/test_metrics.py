"""Trailing metrics against exact decimal arithmetic in Python."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal, getcontext

from pyspark.sql import functions as F

from pricewell.operators import metrics

getcontext().prec = 60
Q4 = Decimal("0.0001")
SCHEMA = ("stock_id long, symbol string, trade_date date, open decimal(14,4), high decimal(14,4), "
          "low decimal(14,4), close decimal(14,4), volume long, ingested_at timestamp")


def r4(x: Decimal) -> Decimal:
    return x.quantize(Q4, rounding=ROUND_HALF_UP)


def exact(series):
    """Metrics of one stock's (close, volume) rows, computed row by row."""
    out, returns = [], []
    for i, (close, volume) in enumerate(series):
        prev = series[i - 1][0] if i else None
        ret = r4((close - prev) / prev * 100) if prev else None
        returns.append(ret)
        w7 = series[max(0, i - 6): i + 1]
        w30 = series[max(0, i - 29): i + 1]
        ma7 = r4(sum(c for c, _ in w7) / len(w7))
        ma30 = r4(sum(c for c, _ in w30) / len(w30))
        vols = [Decimal(v) for _, v in w7]
        vavg = int((sum(vols) / len(vols)).quantize(Decimal(1), rounding=ROUND_HALF_UP))
        rs = [r for r in returns[max(0, i - 6): i + 1] if r is not None]
        if len(rs) >= 2:
            mean = sum(rs) / len(rs)
            var = sum((r - mean) ** 2 for r in rs) / (len(rs) - 1)
            vol = r4(var.sqrt())
        else:
            vol = None
        out.append((ret, ma7, ma30, vol, vavg))
    return out


def test_metrics_match_exact_arithmetic(spark):
    rnd = random.Random(11)
    rows, expected = [], {}
    t = dt.datetime(2025, 1, 1)
    for stock in range(1, 6):
        n = rnd.choice([1, 2, 9, 45])
        day = dt.date(2024, 1, 1)
        series = []
        for i in range(n):
            day += dt.timedelta(days=rnd.choice([1, 1, 3]))
            close = Decimal(rnd.choice([100, 101, 99, 100]) * 10000 + rnd.randint(-3, 3)) / 10000
            if stock == 5:
                close = Decimal("100.0000") + Decimal(i % 2) / 10000   # long runs of near-equal closes
            volume = rnd.choice([0, 1, 2, 3, None, 10**12])
            series.append((close, volume or 0))
            rows.append((stock, f"S{stock}", day, close, close, close, close, volume, t))
            expected[(stock, day)] = None
        for (d, _), m in zip([(r[2], r) for r in rows if r[0] == stock], exact(series)):
            expected[(stock, d)] = m
    staged = spark.createDataFrame(rows, SCHEMA).withColumn("volume", F.coalesce("volume", F.lit(0).cast("bigint")))
    got = {
        (r.stock_id, r.trade_date): (r.daily_return, r.moving_avg_7d, r.moving_avg_30d, r.volatility_7d, r.volume_avg_7d)
        for r in metrics.stock_metrics(staged).collect()
    }
    assert got == expected


def test_half_way_means_round_away_from_zero(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [
        (1, "A", dt.date(2025, 1, 1), Decimal("1.0000"), Decimal("1.0000"), Decimal("1.0000"), Decimal("1.0000"), 1, t),
        (1, "A", dt.date(2025, 1, 2), Decimal("1.0001"), Decimal("1.0001"), Decimal("1.0001"), Decimal("1.0001"), 2, t),
    ]
    (first, second) = metrics.stock_metrics(spark.createDataFrame(rows, SCHEMA)).orderBy("trade_date").collect()
    assert second.moving_avg_7d == Decimal("1.0001")      # 1.00005 rounds up
    assert second.volume_avg_7d == 2                      # 1.5 rounds up
    assert second.daily_return == Decimal("0.0100")
    assert first.daily_return is None and first.volatility_7d is None and second.volatility_7d is None


def test_one_stock_never_affects_another(spark):
    t = dt.datetime(2025, 1, 1)
    a = [(1, "A", dt.date(2025, 1, d), Decimal(d), Decimal(d), Decimal(d), Decimal(d), d, t) for d in range(1, 10)]
    b = [(2, "B", dt.date(2025, 1, d), Decimal(50 - d), Decimal(50 - d), Decimal(50 - d), Decimal(50 - d), d, t) for d in range(1, 10)]
    alone = {tuple(r) for r in metrics.stock_metrics(spark.createDataFrame(a, SCHEMA)).collect()}
    mixed = {tuple(r) for r in metrics.stock_metrics(spark.createDataFrame(a + b, SCHEMA).repartition(3)).collect() if r.stock_id == 1}
    assert alone == mixed
