"""Near duplicates by 64-bit SimHash fingerprints.

A fingerprint has a bit set where more than half of a text's word-shingle hashes have it, so
texts that share most shingles differ in few bits. To find all fingerprints at most two bits
apart, each is cut into two segments: one of the two then differs in at most one bit. Every
segment is indexed in 32 variants, each with another bit left out; a segment that differs in at
most one bit shares a variant. Equal variants meet in an aggregate, and the pair is checked for
its distance.

A variant met by three or more fingerprints is not expanded into pairs. Its members are linked
through shared neighbours instead: two fingerprints are at most two bits apart exactly if some
value is within one bit of both, so hanging all holders of such a value on its smallest holder
gives the same components, with as many links as holders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from parley.plans.storage import cut_lineage

from .components import connected_components
from .text import text_slices

SHINGLE = 3
MAX_BITS = 2
SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a text: ASCII lower case, words between white space, ``shingle`` words each.

    Shorter texts are one shingle; a null text or one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        hashes = [xxh64_intdigest(b" ".join(words), SEED)]
    else:
        hashes = [xxh64_intdigest(b" ".join(s), SEED) for s in zip(*(words[i:] for i in range(shingle)))]
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _BLOCK):
        block = np.array(hashes[start:start + _BLOCK], "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, fp) for every row of ``docs``; fp is the fingerprint's 64 bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            values = np.array([fingerprint(t, shingle) for t in part.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fp"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, fp bigint")


def _variants(values: DataFrame) -> DataFrame:
    """``values`` (fp) with ``key``: segment, left-out bit and the segment's other bits."""
    segment = "(shiftrightunsigned(fp, w & 32) & 4294967295L)"
    return values.select("fp", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("w")).select(
        "fp", F.expr(f"(shiftleft(w + 0L, 32)) | ({segment} & ~shiftleft(1L, w & 31))").alias("key"))


def _neighbours(values: DataFrame) -> DataFrame:
    """``values`` (fp) with ``key``: the fingerprint and all 64 that differ from it in one bit."""
    return values.select("fp", F.explode(F.sequence(F.lit(-1), F.lit(63))).alias("w")).select(
        "fp", F.expr("if(w < 0, fp, fp ^ shiftleft(1L, w))").alias("key"))


def fingerprint_links(values: DataFrame) -> DataFrame:
    """Edges (a, b) that connect exactly the distinct ``values`` (fp) at most two bits apart.

    Not every such pair is an edge, but its two ends are always in one component.
    """
    met = _variants(values).groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b"))
    met, _ = cut_lineage(met.where("n > 1"), values.sparkSession, "variants")
    pairs = met.where("n = 2").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS).select("a", "b")
    crowd = _variants(values).join(met.where("n > 2").select("key"), "key", "left_semi").select("fp").distinct()
    near = _neighbours(crowd)
    shared = near.groupBy("key").agg(F.min("fp").alias("b"), F.max("fp").alias("last")).where("b <> last").drop("last")
    stars = near.join(shared, "key").where("fp <> b").select(F.col("fp").alias("a"), "b")
    return pairs.unionAll(stars).distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits), component_id.

    Rows whose fingerprints differ in at most two bits are linked; ``component_id`` is the
    smallest ``doc_id`` reachable over links, the row's own included (null ids don't count).
    """
    prints, _ = cut_lineage(fingerprints(docs, shingle), docs.sparkSession, "fingerprints")
    values = prints.groupBy("fp").agg(F.min("doc_id").alias("first_doc"))
    # Each fingerprint is about to become 64 rows, so the few bytes that they take now are spread out.
    spread = values.select("fp").repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    roots = connected_components(fingerprint_links(spread)).withColumnRenamed("node", "fp")
    rooted = values.join(roots, "fp", "left").select("fp", "first_doc", F.coalesce("component", "fp").alias("component"))
    smallest = rooted.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    ids = rooted.join(smallest, "component").select("fp", "component_id")
    return prints.join(ids, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
