"""Tables that a stream writes in one part per micro-batch.

A part is a new folder, so nothing is ever rewritten. Now and then all parts
are folded into a base that opens a new generation folder; later parts go
there, so listing and reading a table cost as much as the parts since its last
base, however old the stream is. A micro-batch that runs again after a crash
writes its part again under the same epoch number: one part counts per epoch,
and none whose epoch the base already holds.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

FIRST_GENERATION = f"from-{0:012d}"


def file_system(spark: SparkSession, path: str):
    """``path`` as a Hadoop path, and the file system that holds it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = file_system(spark, path)
    return fs.exists(p)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``, in order."""
    p, fs = file_system(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []


class EpochTable:
    """One such table below ``path``.

    ``fold`` reduces rows to those that still matter. Folding a folded table
    together with later rows must equal folding all rows at once. Only the
    stream that writes the table may compact it, between its micro-batches.
    """

    def __init__(self, spark: SparkSession, path: str, fold: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.fold = spark, path, fold

    def _generation(self) -> str:
        """The newest generation folder whose base is complete, else the first."""
        for name in reversed(folders(self.spark, self.path)):
            if exists(self.spark, f"{self.path}/{name}/base/_SUCCESS"):
                return name
        return FIRST_GENERATION

    def _parts(self, generation: str) -> tuple[list[str], dict[int, str]]:
        """The generation's base, if it has one, and one complete part of each later epoch."""
        root, first = f"{self.path}/{generation}", int(generation.split("-")[1])
        names = [n for n in folders(self.spark, root) if exists(self.spark, f"{root}/{n}/_SUCCESS")]
        epochs = {int(n.split("-")[1]): f"{root}/{n}" for n in names if n != "base"}
        return [f"{root}/base"] if "base" in names else [], {e: p for e, p in epochs.items() if e >= first}

    def append(self, rows: DataFrame, epoch: int) -> DataFrame:
        """Write the part of a micro-batch and return it as read back."""
        part = f"{self.path}/{self._generation()}/epoch-{epoch:012d}-{uuid.uuid4().hex}"
        rows.write.parquet(part)
        return self.spark.read.schema(rows.schema).parquet(part)

    def read(self, before: int | None = None) -> DataFrame | None:
        """The folded table, or None before the first part.

        With ``before`` the parts of that epoch and later ones are left out,
        unless they are already folded into the base.
        """
        base, later = self._parts(self._generation())
        paths = [*base, *[path for epoch, path in later.items() if before is None or epoch < before]]
        return self.fold(self.spark.read.parquet(*paths)) if paths else None

    def compact(self, least_parts: int = 1) -> bool:
        """Fold everything into a new base if ``least_parts`` parts or more follow the last one."""
        base, later = self._parts(self._generation())
        if len(later) < max(least_parts, 1):
            return False
        folded = self.fold(self.spark.read.parquet(*base, *later.values()))
        folded.write.parquet(f"{self.path}/from-{max(later) + 1:012d}-{uuid.uuid4().hex}/base")
        return True
