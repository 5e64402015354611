"""Mix sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings it to its target share.
A document's number of copies is the Poisson quantile of a hash of its id, so
every run and every retry makes the same copies. Copies are dealt out by hash
over all partitions and sorted by hash within them, which shuffles globally.

A null source is a source like any other. Sources without a weight, or with
weight zero, are left out. Repeated rows draw the same number and so repeat
together. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import written
from quarry.session import prepare
from quarry.sources.tables import table_path

SEED = 17
SMOOTHING = 0.5
LARGEST_RATE = 8.0
LONGEST_TAIL = 50


def smoothed_weights(counts: DataFrame, exponent: float = SMOOTHING) -> DataFrame:
    """Weights proportional to a power of each source's size: 1 keeps the mix, 0 makes all sources equal."""
    return counts.select("source", F.pow("n", F.lit(exponent)).alias("weight"))


def repetition_rates(counts: DataFrame, weights: DataFrame) -> DataFrame:
    """Mean copies per document for each source, so that the expected total stays the number of documents kept."""
    w = weights.select(F.col("source").alias("w_source"), "weight")
    both = counts.join(w, F.col("source").eqNullSafe(F.col("w_source")) & (F.col("weight") > 0)).drop("w_source")
    totals = both.agg(F.sum("n").alias("all_n"), F.sum("weight").alias("all_weight"))
    return both.crossJoin(F.broadcast(totals)).select(
        "source", (F.col("weight") / F.col("all_weight") * F.col("all_n") / F.col("n")).alias("rate"))


def uniform(*values: Column) -> Column:
    """A number in [0, 1) from a hash of the values."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / F.lit(float(1 << 53))


def poisson_quantile(rate: Column, *key: Column) -> Column:
    """The Poisson count with mean ``rate`` at the quantile that ``key`` hashes to.

    A large rate is split into equal parts of at most ``LARGEST_RATE``, each
    with a hash of its own; a sum of Poisson counts is again a Poisson count.
    """
    parts = F.greatest(F.lit(1), F.ceil(rate / LARGEST_RATE).cast("int"))
    part_rate = rate / parts

    def one(part: Column) -> Column:
        start = F.struct(F.exp(-part_rate).alias("p"), F.exp(-part_rate).alias("sum"), F.lit(0).alias("n"))
        u = uniform(*key, part)
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(LONGEST_TAIL)), start,
            lambda s, k: F.when(u < s["sum"], s).otherwise(F.struct(
                (s["p"] * part_rate / k).alias("p"), (s["sum"] + s["p"] * part_rate / k).alias("sum"), k.alias("n"))),
            lambda s: s["n"])

    return F.aggregate(F.transform(F.sequence(F.lit(1), parts), one), F.lit(0), lambda total, n: total + n)


def copied_rows(docs: DataFrame, weights: DataFrame | None = None, seed: int = SEED) -> DataFrame:
    """Each row of ``docs`` as the struct ``document``, copied to its source's target weight, in random order.

    ``copy`` counts a document's copies and ``rate`` is their expected number.
    Being inside the struct, no column of ``docs`` can clash with those.
    """
    counts = docs.groupBy("source").agg(F.count("*").alias("n"))
    rates = repetition_rates(counts, smoothed_weights(counts) if weights is None else weights)
    # Spark knows a written table's size, so it sends few sources to all tasks instead of moving the texts to them.
    rates = written(rates.select(F.col("source").alias("rate_source"), "rate"), "source_rates")
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("document"))
    source, doc_id = F.col("document.source"), F.col("document.doc_id")
    drawn = rows.join(rates, source.eqNullSafe(F.col("rate_source"))).withColumn("copies", poisson_quantile(F.col("rate"), doc_id, F.lit(seed)))
    every = drawn.filter("copies > 0").select("document", "rate", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    placed = every.withColumn("place", F.xxhash64(doc_id, "copy", F.lit(seed)))
    return placed.repartition("place").sortWithinPartitions("place").drop("place")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, seed: int = SEED) -> DataFrame:
    """``docs`` with each row copied to its source's target weight, in random order, plus ``copy`` and ``rate``.

    ``weights`` has ``source`` and ``weight``; by default sizes are smoothed
    by :func:`smoothed_weights`. Columns named ``copy`` or ``rate`` are replaced.
    """
    return copied_rows(docs.drop("copy", "rate"), weights, seed).select("document.*", "rate", "copy")


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None, seed: int = SEED) -> DataFrame:
    """The rows that :func:`mix_sources` gives, with the columns of ``docs`` unchanged whatever their names."""
    return copied_rows(docs, weights, seed).select("document.*")


def mixed_corpus(spark: SparkSession, data: str) -> DataFrame:
    """The whole ``documents`` table, mixed to smoothed source weights."""
    return mix_sources(prepare(spark).read.parquet(table_path(data, "documents")))
