"""The trie of all conversation beginnings, with what its nodes would save as shared prefixes.

Conversations that start with the same turns share a path of nodes. The trie is taken apart from its
deepest turns: conversations that end at a depth join the nodes left over from below, equal paths
are merged, and that gives the nodes of this depth with everything their subtrees hold. Then the
last turn is stripped from each path and the next depth follows. Each node is written once and
each level needs one grouping, whose sums combine before they are shuffled.

A path is a string of turn digests. Most long conversations are alone from some turn on; such a tail
is cut off in one go, so the number of levels follows from what is shared, not from the longest
conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.plans.storage import cut_lineage, remove_scratch

#: Bytes of a turn in a path: the MD5 of role and text, then the number of bytes of the text.
TURN, SIZE = 20, 4
#: Ids are joined to strings in blocks of so many before one task hashes a node's blocks in order.
ID_BLOCK = 8192


def turn_digest(role: Column, text: Column) -> Column:
    """A turn as it stands in a path, in hex digits; a null role or text counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.concat(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)), F.lpad(F.hex(F.octet_length(text)), 2 * SIZE, "0"))


def turn_lists(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): the digests of each conversation in order of ``turn``, nulls first.

    Rows that share a number all stay, in order of their digest. Rows without a ``conv_id`` are left out.
    """
    row = F.struct("turn", turn_digest(F.col("role"), F.col("text")).alias("digest"))
    return (turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))
            .select("conv_id", F.col("rows.digest").alias("turns")))


def _ends(conversations: DataFrame) -> DataFrame:
    """One row per distinct path: its smallest conversation, how many have it, and the digest of all their ids."""
    blocks = conversations.groupBy("path", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = None
        for part in parts:
            done = []
            for p, conv, n, ids in part[["path", "conv_id", "n_convs", "ids"]].itertuples(index=False):
                if p == path:
                    digest.update(b"," + ids.encode())
                    count += n
                else:
                    if path is not None:
                        done.append((path, first, count, digest.hexdigest()))
                    path, first, count, digest = p, conv, n, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["path", "conv_id", "n_convs", "ends_sha256"])
        if path is not None:
            yield pd.DataFrame([(path, first, count, digest.hexdigest())], columns=["path", "conv_id", "n_convs", "ends_sha256"])

    tasks = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (blocks.repartition(tasks, "path").sortWithinPartitions("path", "block")
            .mapInPandas(run, "path binary, conv_id bigint, n_convs bigint, ends_sha256 string"))


def _prefix(depth: Column) -> Column:
    """The first ``depth`` turns of a path."""
    return F.substring("path", F.lit(1), depth * TURN)


def _text_bytes(first: Column, last: Column) -> Column:
    """UTF-8 bytes of the texts of a path's turns from ``first`` to ``last``, counted from 1."""
    size = lambda turn: F.conv(F.hex(F.substring("path", turn * TURN - SIZE + 1, F.lit(SIZE))), 16, 10).cast("long")
    return F.aggregate(F.sequence(first, last), F.lit(0).cast("long"), lambda total, turn: total + size(turn))


def _cut_tails(ends: DataFrame) -> DataFrame:
    """``ends`` with ``enters``: a depth from which on no other path has the same beginning.

    Only the depths 1, 2, 4, 8, ... are tried, so it may lie up to twice as deep as it could.
    """
    tried = ends.where("depth > 0").select("path", F.explode(F.expr("transform(sequence(0, int(log2(depth))), k -> shiftleft(1, k))")).alias("at"))
    alone = tried.groupBy("at", F.md5(_prefix(F.col("at"))).alias("start")).agg(F.count(F.lit(1)).alias("n"), F.first("path").alias("path")).where("n = 1")
    cut = alone.groupBy("path").agg(F.min("at").alias("enters"))
    return ends.join(cut, "path", "left").withColumn("enters", F.coalesce("enters", "depth"))


def _nodes(merged: DataFrame) -> DataFrame:
    """Finished nodes from what is known of them and their children: keys and the last text are added."""
    last = F.when(F.col("depth") > 0, _text_bytes(F.col("depth"), F.col("depth"))).otherwise(0)
    return merged.select(
        F.md5("path").alias("key"), F.when(F.col("depth") > 0, F.md5(_prefix(F.col("depth") - 1))).alias("parent"), "path", "depth", "conv_id", "n_convs",
        "n_children", F.greatest("n_leaves", F.lit(1).cast("long")).alias("n_leaves"),
        F.when(F.col("n_convs") > 1, F.col("saved_tokens") + (F.col("n_convs") - 1) * last).otherwise(0).cast("long").alias("saved_tokens"), "ends_sha256")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per node: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256.

    ``conversations`` has (conv_id, turns), one row each, with ``turns`` as ``turn_lists`` gives them;
    null and empty lists are conversations without turns. A node stands for all conversations that
    begin with its turns, the root for all; ``conv_id`` is the smallest of them. ``n_leaves`` counts the
    nodes without children below a node, or the node itself if it has none. ``saved_tokens`` sums, over a
    node and all below it, the bytes of its last text times the conversations beyond the first.
    ``ends_sha256`` digests the ids of the conversations that end there. Without conversations there
    are no nodes. Other columns are not carried over.
    """
    spark, scratch = conversations.sparkSession, []

    def kept(df: DataFrame, purpose: str) -> DataFrame:
        stored, folder = cut_lineage(df, spark, purpose)
        scratch.append(folder)
        return stored

    path = F.coalesce(F.unhex(F.array_join("turns", "")), F.lit(b""))
    ends = _ends(conversations.where("conv_id is not null").select("conv_id", path.alias("path")))
    ends = _cut_tails(kept(ends.withColumn("depth", (F.octet_length("path") / TURN).cast("int")), "ends"))

    # A path's nodes from the depth where it enters the peeling; those below are its tail.
    more, after = F.col("at") < F.col("depth"), F.col("at") + 1
    steps = ends.withColumn("at", F.explode(F.sequence("enters", "depth")))
    steps = kept(steps.select(
        _prefix(F.col("at")).alias("start"), "at", "conv_id", "n_convs", more.cast("long").alias("n_children"), more.cast("long").alias("n_leaves"),
        F.when(more & (F.col("n_convs") > 1), _text_bytes(after, F.col("depth")) * (F.col("n_convs") - 1)).otherwise(0).cast("long").alias("saved_tokens"),
        F.when(~more, F.col("ends_sha256")).alias("ends_sha256"), (F.col("at") > F.col("enters")).alias("in_tail")).withColumnsRenamed({"start": "path", "at": "depth"}), "path-ends")
    levels = [_nodes(steps.where("in_tail"))]
    entering = steps.where("not in_tail").drop("in_tail")

    depth = entering.agg(F.max("depth")).first()[0]
    left = entering.limit(0)
    while depth is not None and depth >= 0:
        merged = entering.where(F.col("depth") == depth).unionByName(left).groupBy("path", "depth").agg(
            F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
            F.max("ends_sha256").alias("ends_sha256"))
        levels.append(kept(_nodes(merged), "level"))
        left = levels[-1].select(_prefix(F.col("depth") - 1).alias("path"), (F.col("depth") - 1).alias("depth"), "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"),
                                 "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ends_sha256"))
        depth -= 1

    nodes = reduce(DataFrame.unionByName, levels)
    parents = nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    result, _ = cut_lineage(nodes.join(parents, "parent", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")), spark, "trie")
    for folder in scratch:
        remove_scratch(spark, folder)
    return result
