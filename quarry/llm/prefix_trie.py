"""The trie of shared conversation beginnings, peeled from its deepest turns to the root.

A node stands for one distinct sequence of first turns; its members are the
conversations that start with it. :func:`prefix_trie` begins with the deepest
turn that two conversations share. At each depth the conversations that end
there join the nodes left over from the depth below, whose last turn has just
been stripped, and equal sequences merge. Members, leaves and saved tokens are
summed in that same grouping, so every node is found and totalled once. Turns
that only one conversation reaches need no merging and are placed directly.

A turn's sequence is identified by two sums of 64-bit hashes over all turns up
to it. Long conversations are summed in pieces of bounded length, and the ids
of conversations with equal turns are hashed in pieces too, so neither a very
long conversation nor a very common one has to fit in a task.

Null roles and texts count as empty. Turns without a ``conv_id`` are left out.
Repeated turns are turns of their own. Without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import written
from quarry.operators.keys import dense_ids
from quarry.session import prepare
from quarry.sources.tables import table_path

PIECE_TURNS = 1024
#: Conversations whose ids agree above this many bits are written as one piece of text.
PIECE_ID_BITS = 14
NODE = ["key", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1), ``role`` and ``text`` in the order of ``turn``, then role, then text."""
    filled = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    counted = written(dense_ids(filled, "n", ["conv_id", "turn", "role", "text"]), "numbered_turns")
    first = counted.groupBy("conv_id").agg(F.min("n").alias("first"))
    return counted.join(first, "conv_id").select("conv_id", (F.col("n") - F.col("first") + 1).alias("place"), "role", "text")


def _key(first: Column, second: Column, depth: Column) -> Column:
    return F.concat_ws(".", depth, first, second)


def sequences(turns: DataFrame) -> DataFrame:
    """For each turn the ``key`` of all turns up to it, the ``parent`` key without it, and ``tokens``, its text's bytes."""
    hashes = [F.xxhash64(F.lit(seed), "place", "role", "text").cast("decimal(20,0)") for seed in (1, 2)]
    hashed = turns.select("conv_id", F.col("place").alias("depth"), F.octet_length("text").cast("long").alias("tokens"),
                          F.floor(F.col("place") / PIECE_TURNS).alias("piece"), *[h.alias(f"h{i}") for i, h in enumerate(hashes)])
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = hashed.groupBy("conv_id", "piece").agg(*[F.sum(f"h{i}").alias(f"p{i}") for i in (0, 1)])
    pieces = pieces.select("conv_id", "piece", *[F.coalesce(F.sum(f"p{i}").over(earlier), F.lit(0)).alias(f"p{i}") for i in (0, 1)])
    upto = Window.partitionBy("conv_id", "piece").orderBy("depth")
    sums = [(F.col(f"p{i}") + F.sum(f"h{i}").over(upto)).cast("decimal(36,0)") for i in (0, 1)]
    summed = hashed.join(pieces, ["conv_id", "piece"]).withColumns({f"s{i}": s for i, s in enumerate(sums)})
    before = [(F.col(f"s{i}") - F.col(f"h{i}")).cast("decimal(36,0)") for i in (0, 1)]
    return summed.select("conv_id", "depth", "tokens", _key(F.col("s0"), F.col("s1"), F.col("depth")).alias("key"),
                         _key(*before, F.col("depth") - 1).alias("parent"))


def id_digests(ended: DataFrame) -> DataFrame:
    """``key`` and ``ends_sha256``: the hash of the ``conv_id`` of all rows with that key, ascending and comma-joined."""
    pieces = ended.groupBy("key", F.shiftright("conv_id", PIECE_ID_BITS).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = running = None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if key == current:
                    running.update(b"," + ids.encode())
                    continue
                if running:
                    done.append((current, running.hexdigest()))
                current, running = key, hashlib.sha256(ids.encode())
            yield pa.record_batch([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["key", "ends_sha256"])
        if running:
            yield pa.record_batch([pa.array([current]), pa.array([running.hexdigest()])], ["key", "ends_sha256"])

    return pieces.repartition("key").sortWithinPartitions("key", "piece").select("key", "ids").mapInArrow(digest, "key string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """All nodes of the trie of ``conversations`` (``conv_id``) with their ``turns`` (``conv_id``, ``place``, ``role``, ``text``).

    Returns for each node its smallest member ``conv_id`` and ``depth``, the parent's ``parent_conv_id``, the
    numbers of members, children and childless nodes below, the text bytes saved by storing shared turns once,
    and the hash of the ids of members that end there.
    """
    nothing = _key(F.lit(0), F.lit(0), F.lit(0))
    root = conversations.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("tokens"),
                                nothing.alias("key"), F.lit(None).cast("string").alias("parent"))
    steps = written(sequences(turns).unionByName(root), "conversation_steps")
    last = written(steps.groupBy("conv_id").agg(F.max_by(F.struct("depth", "key"), "depth").alias("at")).select("conv_id", "at.*"),
                   "conversation_ends")
    shared = steps.groupBy("depth", "key").agg(F.count("*").alias("n")).where("n > 1").agg(F.max("depth")).first()[0] or 0

    # Below the deepest shared turn, each turn is a node with one member.
    own = steps.where(F.col("depth") > shared).join(last.select("conv_id", F.col("depth").alias("length")), "conv_id")
    alone = own.select("key", "parent", "depth", "conv_id", F.lit(1).alias("n_convs"), (F.col("depth") < F.col("length")).cast("long").alias("n_children"),
                       F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"))
    levels = [alone.select(NODE)]
    below = levels[0].where(F.col("depth") == shared + 1)
    for depth in range(shared, -1, -1):
        stripped = below.select(F.col("parent").alias("key"), "conv_id", "n_convs", F.lit(1).alias("child"), "n_leaves", "saved_tokens")
        ended = last.where(F.col("depth") == depth).select("key", "conv_id", F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        merged = stripped.union(ended).groupBy("key").agg(
            F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("child").alias("n_children"),
            F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved_tokens").alias("saved"))
        turn = steps.where(F.col("depth") == depth).select("conv_id", "depth", "parent", "tokens")
        nodes = merged.join(turn, "conv_id").withColumn("saved_tokens", F.col("saved") + (F.col("n_convs") - 1) * F.col("tokens"))
        below = written(nodes.select(NODE), "prefix_nodes")
        levels.append(below)

    nodes = reduce(DataFrame.union, levels)
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    none = F.lit(hashlib.sha256().hexdigest())
    return nodes.join(parents, "parent", "left").join(id_digests(last), "key", "left").select(
        "conv_id", "depth", "parent_conv_id", *[F.col(c).cast("long").alias(c) for c in NODE[4:]],
        F.coalesce("ends_sha256", none).alias("ends_sha256"))


def with_shared_openings(turns: DataFrame) -> DataFrame:
    """Numbered turns of conversations that open like a neighbour.

    Each conversation takes its first turns, up to eight by a hash of its id, from the one whose id is the next
    multiple of five below, and goes on with its own turns after as many.
    """
    numbered = written(numbered_turns(turns), "placed_turns")
    lengths = numbered.groupBy("conv_id").agg(F.max("place").alias("length"))
    taken = F.crc32(F.col("conv_id").cast("string")) % 9
    talks = lengths.select("conv_id", (F.col("conv_id") - F.col("conv_id") % 5).alias("donor"), taken.alias("taken"))
    donors = lengths.select(F.col("conv_id").alias("donor"), F.col("length").alias("donor_length"))
    talks = talks.join(donors, "donor", "left").withColumn("opening", F.least("taken", F.coalesce("donor_length", F.lit(0))))
    openings = numbered.where("place <= 8").withColumnRenamed("conv_id", "donor").join(talks.select("conv_id", "donor", "taken"), "donor")
    own = numbered.join(talks.select("conv_id", "taken", "opening"), "conv_id").where("place > taken")
    return openings.where("place <= taken").select("conv_id", "place", "role", "text").union(
        own.select("conv_id", F.col("place") - F.col("taken") + F.col("opening"), "role", "text"))


def shared_openings(spark: SparkSession, data: str) -> DataFrame:
    """The prefix trie of all conversations after they took shared openings."""
    turns = prepare(spark).read.parquet(table_path(data, "conversations")).select("conv_id", "turn", "role", "text")
    return prefix_trie(with_shared_openings(turns), turns.where("conv_id is not null").select("conv_id").distinct())
