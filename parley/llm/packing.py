"""Packing documents into training sequences of fixed length.

Lengths are whole numbers up to the capacity, so the whole corpus is described by a histogram of
at most that many counts. Patterns of a few lengths that fill a sequence exactly are enumerated,
non-negative least squares says how often each should be used to reproduce the histogram, and the
counts are rounded down. What is left is placed by best fit, longest first, again on counts: equal
documents and equally filled sequences are handled together. The plan depends on the capacity,
not on the number of documents.

Documents then take their places in the plan by their rank among those of the same length. Ranks
are counted in shards and added up, so a length that a third of all documents have is no hot spot.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.plans.storage import cut_lineage

from .text import text_slices
from .tokens import word_encoder

CAPACITY = 4096
END_ID = 1


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 with_ids: bool = False) -> DataFrame:
    """Documents as token ids plus ``end_id``, cut where longer than ``capacity``.

    One row per piece: doc_id, piece (from 0), start (ids before it), length, ids_crc32 (of the
    ids as little-endian 32-bit numbers) and, if asked for, the ids. A null text is empty: its
    only id is ``end_id``. ``tokenizer`` is the path of a tokenizers file on every worker.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for part in text_slices(batches, "text"):
            ids, sizes = encoder.encode([t or "" for t in part.column("text").to_pylist()])
            rows, piece, start, length, check, kept = [], [], [], [], [], []
            at = 0
            for row, size in enumerate(sizes.tolist()):
                own = np.append(ids[at:at + size], end_id).astype("<u4")
                at += size
                for k, first in enumerate(range(0, len(own), capacity)):
                    cut = own[first:first + capacity]
                    rows.append(row), piece.append(k), start.append(first), length.append(len(cut))
                    check.append(crc32(cut.tobytes()))
                    if with_ids:
                        kept.append(cut)
            columns = {"doc_id": part.column("doc_id").take(pa.array(rows, pa.int64())), "piece": pa.array(piece, pa.int32()),
                       "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                       "ids_crc32": pa.array(check, pa.int64())}
            if with_ids:
                columns["ids"] = pa.array(kept, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(columns)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return docs.select("doc_id", "text").mapInArrow(run, schema + (", ids array<bigint>" if with_ids else ""))


def exact_patterns(present: np.ndarray, capacity: int, choices: int = 12) -> np.ndarray:
    """Patterns of one to four present lengths, longest first, that add up to ``capacity``.

    Rows are padded with 0. For each longest length, partners are spread evenly over those that
    fit, and the last length is the one that fills the sequence.
    """
    has = np.zeros(capacity + 1, bool)
    has[present] = True
    present = np.flatnonzero(has)
    found = {(capacity, 0, 0, 0)} if has[capacity] else set()
    spread = lambda fit: fit[np.unique(np.linspace(0, len(fit) - 1, choices).astype(int))].tolist() if len(fit) else []
    up_to = lambda most: present[:np.searchsorted(present, most, side="right")]
    for a in present.tolist():
        rest = capacity - a
        if 0 < rest <= a and has[rest]:
            found.add((a, rest, 0, 0))
        for b in spread(up_to(min(a, rest - 1))):
            left = rest - b
            if left <= b and has[left]:
                found.add((a, b, left, 0))
            for c in spread(up_to(min(b, left - 1)))[::3]:
                if left - c <= c and has[left - c]:
                    found.add((a, b, c, left - c))
    return np.array(sorted(found, reverse=True), np.int64).reshape(-1, 4)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, passes: int = 200) -> np.ndarray:
    """How often to use each pattern: the non-negative least-squares fit to the histogram.

    Multiplicative updates keep every count non-negative and never increase the error.
    """
    used = patterns > 0
    wanted = np.where(used, histogram[patterns], 0).sum(axis=1).astype(float)
    repeats = np.where(used, histogram[patterns], np.inf).min(axis=1) / 4.0 if len(patterns) else np.empty(0)
    for _ in range(passes):
        made = np.bincount(patterns.ravel(), np.where(used, repeats[:, None], 0).ravel(), len(histogram))
        repeats = repeats * wanted / np.maximum(np.where(used, made[patterns], 0).sum(axis=1), 1e-12)
    return repeats


def plan_places(histogram: np.ndarray, capacity: int) -> pd.DataFrame:
    """Places for ``histogram[n]`` documents of each length n, as runs of equal places.

    A row says: ``count`` documents of this ``length``, from rank ``first``, go to ``offset`` of
    the sequences numbered from ``sequence``, one each.
    """
    left, taken, rows, made = histogram.astype(np.int64).copy(), np.zeros(capacity + 1, np.int64), [], 0

    def put(length: int, count: int, sequence: int, offset: int) -> None:
        rows.append((length, taken[length], count, sequence, offset))
        taken[length] += count
        left[length] -= count

    patterns = exact_patterns(np.flatnonzero(left), capacity)
    repeats = np.floor(fit_repeats(patterns, left) + 1e-6).astype(np.int64)
    for pattern, count in zip(patterns[repeats > 0].tolist(), repeats[repeats > 0].tolist()):
        lengths = [n for n in pattern if n]
        count = min([count, *(int(left[n]) // lengths.count(n) for n in lengths)])
        if count:
            offset = 0
            for n in lengths:
                put(n, count, made, offset)
                offset += n
            made += count
    open_: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by free space: (first sequence, how many)
    filled = np.zeros(capacity + 1, bool)
    for length in np.flatnonzero(left)[::-1].tolist():
        while left[length]:
            free = length + int(filled[length:].argmax())
            if filled[free]:
                sequence, n = open_[free].pop()
                filled[free] = bool(open_[free])
            else:
                free = capacity
                sequence, n = made, -(-int(left[length]) // (capacity // length))
                made += n
            each = free // length
            full = min(n, int(left[length]) // each)
            some = int(left[length]) - full * each if full < n else 0
            parts = [(full, each), (1, some), (n - full - 1, 0)] if some else [(full, each), (n - full, 0)]
            for number, copies in parts:
                if number:
                    for k in range(copies):
                        put(length, number, sequence, capacity - free + k * length)
                    rest = free - copies * length
                    if rest:
                        open_[rest].append((sequence, number))
                        filled[rest] = True
                    sequence += number
    return pd.DataFrame(rows, columns=["length", "first", "count", "sequence", "offset"]).sort_values(["length", "first"])


def pack(pieces: DataFrame, capacity: int = CAPACITY, shards: int = 256) -> DataFrame:
    """``pieces`` (doc_id, piece, length, ...) with sequence_id and offset.

    Sequences hold at most ``capacity`` tokens and have no gaps; lengths must be from 1 to
    ``capacity``. Repeated rows each get a place. Columns of these two names are replaced.
    """
    spark = pieces.sparkSession
    kept, _ = cut_lineage(pieces.drop("sequence_id", "offset"), spark, "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    for row in kept.groupBy("length").count().collect():
        histogram[row["length"]] = row["count"]
    plan = plan_places(histogram, capacity)
    key = lambda length, rank: (np.asarray(length, np.int64) << 44) + np.asarray(rank, np.int64)
    starts, first, sequence, offset = key(plan["length"], plan["first"]), *(plan[c].to_numpy(np.int64) for c in ("first", "sequence", "offset"))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        row = np.searchsorted(starts, key(length, rank), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[row] + rank.to_numpy() - first[row], "offset": offset[row]})

    sharded = kept.withColumn("_shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)).cast("int"))
    before = (sharded.groupBy("length", "_shard").agg(F.count(F.lit(1)).alias("_n"))
              .select("length", "_shard", (F.sum("_n").over(Window.partitionBy("length").orderBy("_shard")) - F.col("_n")).alias("_before")))
    ranked = sharded.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_shard").orderBy("doc_id", "piece")) - 1)
    placed = ranked.join(before, ["length", "_shard"]).withColumn("_place", place("length", F.col("_rank") + F.col("_before")))
    return placed.select(*kept.columns, "_place.sequence_id", "_place.offset")
