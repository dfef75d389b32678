"""The newest part of a landing table, for readers that come back often."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.session import materialize
from pricewell.sources.tables import write_table

EPOCH = dt.date(1970, 1, 1)


class LandedBars:
    """The landing table ``raw``, which must not change while this object is in use.

    Days are numbers since 1970. A read that starts at some day uses the
    smallest copy below ``folder`` that reaches back so far. Where none does, a
    new copy is written that reaches at least twice as far as those before, so
    the table itself is read few times however many reads there are.
    """

    def __init__(self, raw: DataFrame, folder: str, today: dt.date):
        self.raw, self.folder, self.today = raw, folder, (today - EPOCH).days
        self.copies: dict[int, DataFrame] = {}

    def since(self, day: int) -> DataFrame:
        """Every landed revision of bars dated ``day`` or later, and maybe some earlier ones."""
        if not any(start <= day for start in self.copies):
            start = min([day, *[2 * s - self.today for s in self.copies]])
            rows = self.raw.where(F.col("trade_date") >= F.date_from_unix_date(F.lit(start)))
            self.copies[start] = write_table(rows, f"{self.folder}/{uuid.uuid4().hex}")
        return self.copies[max(start for start in self.copies if start <= day)]

    @cached_property
    def first_dates(self) -> DataFrame:
        """The first landed date of each symbol."""
        return materialize(self.raw.groupBy("symbol").agg(F.min("trade_date").alias("first_landed")))
