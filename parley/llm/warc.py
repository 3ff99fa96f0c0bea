"""Web archives as WARC records, and an audit that finds where two copies of one differ.

``write_records`` streams pages into archive files the way a crawler does: records one after the
other, a new file when one is full. ``damaged_records`` compares two copies without comparing
records one by one: records are hashed, hashes of records in one range of offsets are hashed
together, then neighbouring ranges, up to one root for each file. Files with equal roots are done;
in the others only ranges whose hashes differ are looked into, down to single records.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.plans.storage import cut_lineage

from .text import text_slices

FILE_BYTES = 1 << 30
#: Offsets are grouped into ranges of 2**16 bytes, 2**20, and so on up to whole files.
FIRST_RANGE_BITS, LEVEL_BITS, FILE_BITS = 16, 4, 40
CAPTURED = "2024-01-01T00:00:00Z"


def record_bytes(uri: str | None, body: str | None, captured: str = CAPTURED) -> bytes:
    """One WARC resource record. A null address is written as an empty one, a null body as no bytes."""
    payload = (body or "").encode()
    digest = sha256(payload).hexdigest()
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{uri or ''} {digest}")
    head = (f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:{name}>\r\nWARC-Date: {captured}\r\n"
            f"WARC-Target-URI: {' '.join((uri or '').split())}\r\nWARC-Payload-Digest: sha256:{digest}\r\n"
            f"Content-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n")
    return head.encode() + payload + b"\r\n\r\n"


def read_record(data: bytes) -> tuple[dict[str, str], str]:
    """Header fields and body of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])].decode()


def write_records(pages: DataFrame, captured: str = CAPTURED, file_bytes: int = FILE_BYTES) -> DataFrame:
    """(warc_file, offset, page_id, record) for ``pages`` (page_id, url, html).

    Joining a file's records in order of offset gives the file. Files are filled per partition and
    closed once they reach ``file_bytes``, so pages are not moved.
    """
    pages = pages.select("page_id", "url", "html", F.spark_partition_id().alias("part"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, offset = 0, 0
        for part in text_slices(batches, "html"):
            columns = part.to_pydict()
            names, offsets, records = [], [], []
            for uri, body, where in zip(columns["url"], columns["html"], columns["part"]):
                if offset >= file_bytes:
                    number, offset = number + 1, 0
                record = record_bytes(uri, body, captured)
                names.append(f"pages-{where:06d}-{number:05d}.warc"), offsets.append(offset), records.append(record)
                offset += len(record)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(offsets, pa.int64()), part.column("page_id"),
                                              pa.array(records, pa.binary())], ["warc_file", "offset", "page_id", "record"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.mapInArrow(run, f"warc_file string, offset bigint, page_id {id_type}, record binary")


def _leaves(copy: DataFrame, side: int) -> DataFrame:
    return copy.select(F.lit(side).alias("side"), "warc_file", "offset", F.sha2("record", 256).alias("digest"))


def _differing(nodes: DataFrame, *key: str) -> DataFrame:
    """Nodes whose digest differs between the sides, or that one side lacks."""
    side = lambda n: F.max(F.when(F.col("side") == n, F.col("digest")))
    return nodes.groupBy(*key).agg(side(0).alias("digest"), side(1).alias("copy_digest")).where(~F.col("digest").eqNullSafe(F.col("copy_digest")))


def damaged_records(primary: DataFrame, copy: DataFrame) -> DataFrame:
    """Records in which two copies of an archive (warc_file, offset, record) differ.

    Returns warc_file, offset, digest, copy_digest and damage: ``altered``, ``missing`` (from the
    copy) or ``unexpected`` (only in the copy). A null record counts as missing; equal copies give
    no rows. A side's records repeated at one offset count as one, the largest digest.
    """
    spark = primary.sparkSession
    leaves = _leaves(primary, 0).unionAll(_leaves(copy, 1)).where("digest is not null")
    leaves, _ = cut_lineage(leaves.groupBy("side", "warc_file", "offset").agg(F.max("digest").alias("digest")), spark, "leaves")
    levels, below = [], leaves.select("side", "warc_file", "digest", F.col("offset").alias("at"))
    for bits in range(FIRST_RANGE_BITS, FILE_BITS + 1, LEVEL_BITS):
        shift = FIRST_RANGE_BITS if bits == FIRST_RANGE_BITS else LEVEL_BITS
        children = F.sort_array(F.collect_list(F.struct("at", "digest")))
        below, _ = cut_lineage(below.groupBy("side", "warc_file", F.shiftright("at", shift).alias("parent")).agg(
            F.sha2(F.concat_ws(" ", F.transform(children, lambda c: F.concat_ws(":", c["at"].cast("string"), c["digest"]))), 256).alias("digest"))
            .withColumnRenamed("parent", "at"), spark, "ranges")
        levels.append((below, shift))
        if below.where("at > 0").isEmpty():  # one root for each file
            break
    suspects = _differing(levels[-1][0], "warc_file", "at").select("warc_file", "at")
    for (_, shift), lower in zip(reversed(levels), [*[n for n, _ in reversed(levels[:-1])], leaves.withColumnRenamed("offset", "at")]):
        inside = lower.withColumn("up", F.shiftright("at", shift)).join(
            suspects.withColumnRenamed("at", "up"), ["warc_file", "up"], "left_semi")
        differing = _differing(inside, "warc_file", "at")
        suspects = differing.select("warc_file", "at")
    damage = F.when(F.col("copy_digest").isNull(), "missing").when(F.col("digest").isNull(), "unexpected").otherwise("altered")
    return differing.select("warc_file", F.col("at").alias("offset"), "digest", "copy_digest", damage.alias("damage"))
