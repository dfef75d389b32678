"""Mixing sources to target weights by Poisson replication.

Each source should supply a target share of the text. The ratio of that share
to what the source has is the mean number of times its documents should
appear. Every document draws its own number of copies from a Poisson
distribution with that mean, by inverting the distribution at a hash of its
id and text: no coordination, the same draw in every run, and the right total
for each source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.session import run_folder

SEED = 20
EVENNESS = 0.7
LARGEST_MEAN = 32.0


def source_rates(docs: DataFrame, weights: DataFrame | None = None, evenness: float = EVENNESS) -> DataFrame:
    """Per ``source``: its characters, target ``share`` and ``rate``, the mean number of copies.

    ``weights`` (``source``, ``weight``) sets the shares; sources it lacks or
    weighs zero get none. Without it a source of size n weighs n to the power
    ``evenness``: 1 keeps the natural mix, 0 makes all sources equal. The mix
    is as large as the input. An empty text counts as one character, and
    a null source is a source of its own.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.greatest(F.length("text"), F.lit(1))).cast("double").alias("chars"))
    sizes = sizes.select("source", F.coalesce("chars", F.lit(1.0)).alias("chars"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("chars", F.lit(evenness)))
    else:
        given = weights.groupBy(F.col("source").alias("_given")).agg(F.sum("weight").cast("double").alias("weight"))
        weighed = sizes.join(given, F.col("source").eqNullSafe(F.col("_given")), "left").drop("_given")
        weighed = weighed.withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)))
    total = weighed.agg(F.sum("weight").alias("_weights"), F.sum("chars").alias("_chars"))
    return weighed.crossJoin(total).select(
        "source", "chars",
        (F.col("weight") / F.greatest("_weights", F.lit(1e-300))).alias("share"),
        (F.col("weight") / F.greatest("_weights", F.lit(1e-300)) * F.col("_chars") / F.col("chars")).alias("rate"),
    )


def with_distribution(rates: DataFrame) -> DataFrame:
    """Add the cumulative Poisson probabilities to invert.

    A rate above ``LARGEST_MEAN`` is split into ``draws`` equal parts, whose
    independent draws add up to the same distribution without underflow.
    """
    return (
        rates.withColumn("draws", F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int"))
        .withColumn("mean", F.col("rate") / F.col("draws"))
        .withColumn("cumulative", F.expr("""
            aggregate(
                sequence(1, cast(ceil(mean + 10 * sqrt(mean) + 12) as int)),
                named_struct('p', exp(-mean), 'sum', exp(-mean), 'all', array(exp(-mean))),
                (s, k) -> named_struct(
                    'p', s.p * mean / k,
                    'sum', s.sum + s.p * mean / k,
                    'all', concat(s.all, array(s.sum + s.p * mean / k))),
                s -> s.all)"""))
        .select("source", "draws", "cumulative")
    )


def uniform(*parts: Column) -> Column:
    """A number from 0 up to 1, set by the hash of ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(2**53))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, evenness: float = EVENNESS, seed: int = SEED) -> DataFrame:
    """Copies of the documents in their target mix, in one random order over all output files.

    The columns are those of ``docs``, which needs ``doc_id``, ``source`` and
    ``text``. A document occurs as often as it drew, possibly never; rows that
    share id, source and text draw alike, and rows without an id draw by their text.
    An empty table gives no rows.

    The rates are one row per source. They are written to the shared folder,
    so Spark knows their size: it sends them to every task while they
    are small, and beyond that joins by source and splits large sources.
    """
    spark = docs.sparkSession
    path = f"{run_folder(spark, 'source_rates')}/rates"
    with_distribution(source_rates(docs, weights, evenness)).coalesce(1).write.parquet(path)
    rates = spark.read.parquet(path)

    rows = docs.select(F.struct("*").alias("doc"))
    drawn = rows.join(rates, F.col("doc.source").eqNullSafe(rates["source"]))
    drawn = drawn.withColumn("key", F.xxhash64(F.lit(seed), "doc.doc_id", "doc.source", "doc.text"))
    draw = lambda k: F.size(F.filter("cumulative", lambda p: p <= uniform(F.col("key"), k)))
    copies = F.aggregate(F.sequence(F.lit(1), "draws"), F.lit(0), lambda total, k: total + draw(k))
    return (
        drawn.select("doc", "key", copies.alias("copies")).where("copies > 0")
        .select("doc", "key", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
        .withColumn("place", F.xxhash64("key", "copy"))
        .repartition("place").sortWithinPartitions("place")
        .select("doc.*")
    )


def mixed_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus with large sources damped and small ones repeated, shuffled for training."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
