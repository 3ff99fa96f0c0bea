"""Joins of rows with something computed per key from the same rows.

Spark splits a crowded key of a join over several tasks only if both sides are shuffled for that
join. An aggregate over the key already lies where the join wants it, so its shuffle is reused and a
key that a third of all rows hold stays in one task. Here each row also gets a part number, and the
aggregate's rows are repeated once for each part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 8


def join_spread(rows: DataFrame, per_key: DataFrame, keys: list[str], by: Column, parts: int = PARTS,
                how: str = "inner") -> DataFrame:
    """Join on ``keys``; ``by`` tells apart the rows of one key and decides their part.

    ``per_key`` must be small beside ``rows``, as it is repeated ``parts`` times.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(parts)).cast("int"))
    copies = per_key.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(copies, [*keys, "_part"], how).drop("_part")
