"""Line, exact and near-duplicate removal against reference SQL and brute force."""

from itertools import combinations

import numpy as np
import oracle
import pytest
from parley.llm import exact_dedup, line_dedup, queries, simhash
from parley.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, dropped int"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(queries.shared_line_removal, line_dedup.SHARED_LINES_SQL),
                                      (queries.exact_duplicate_groups, exact_dedup.EXACT_GROUPS_SQL)])
def test_same_as_sql(spark, scale, job, sql):
    root = oracle.data_dir(scale)
    oracle.assert_same(job(spark, root), oracle.duck(root), sql)


def test_shared_lines_stay_in_the_first_document(spark):
    rows = [(2, "A common line here\nown", "en", 1), (1, "  a COMMON line here\t\nÉcole commune x", None, 2), (3, None, None, None),
            (4, "", "en", 0), (5, "école commune x\n\n", "en", 0), (None, "a common line here", "en", 0), (6, "short\nshort", "en", 0),
            (7, "short\nA common line here\nA common line here", "en", 0), (7, "short\nA common line here\nA common line here", "en", 0)]
    got = {(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_shared_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {(2, "own", 2, 1), (1, "  a COMMON line here\t\nÉcole commune x", 2, 0), (3, "", 1, 0), (4, "", 1, 0),
                   (5, "école commune x\n\n", 3, 0), (None, "a common line here", 1, 0), (6, "short\nshort", 2, 0), (7, "short", 3, 2)}


def groups(df):
    return sorted((r.doc_id is None, r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in df.collect())


def test_equal_texts_of_many_blocks(spark):
    long = "abcdefgh" * 9
    rows = [(1, long, "", 0), (2, long[:40] + " \n" + long[40:], "", 0), (3, long[:-1] + "x", "", 0), (4, None, "", 0), (5, " \t", "", 0),
            (6, "abcd", "", 0), (6, "abcd", "", 0), (7, long + long, "", 0), (8, long + long, "", 0), (8, long + long, "", 0), (None, "abcd", "", 0)]
    got = groups(exact_dedup.exact_duplicates(spark.createDataFrame(rows, DOCS), block_bytes=8))
    assert got == [(False, 1, 2, 2, False), (False, 2, 2, 2, True), (False, 3, 3, 1, True), (False, 4, 5, 2, False), (False, 5, 5, 2, True),
                   (False, 6, 6, 3, True), (False, 6, 6, 3, True), (False, 7, 7, 3, True), (False, 8, 7, 3, False), (False, 8, 7, 3, False),
                   (True, 0, 6, 3, False)]


def test_blocks_that_share_an_address_get_their_own_names(spark):
    from pyspark.sql import functions as F
    crowded = lambda block, attempt: (F.lit(0).cast("long"), F.lit(0).cast("long")) if attempt == 0 else exact_dedup.block_address(block, attempt)
    docs = spark.createDataFrame([(i, f"text {i % 3}", "", 0) for i in range(9)], DOCS)
    names = exact_dedup.name_texts(docs, address=crowded).collect()
    assert len({(r.doc_id % 3, r.level, r.name) for r in names}) == 3 == len({(r.level, r.name) for r in names})


def brute_components(prints: dict) -> dict:
    root = {k: k for k in prints}
    def find(k):
        while root[k] != k:
            k = root[k]
        return k
    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {k: find(k) for k in prints}


def test_near_duplicates_same_as_all_pairs(spark):
    docs = spark.read.parquet(oracle.data_dir("odd") + "/documents.parquet")
    got = simhash.near_duplicates(docs).collect()
    prints = {r.doc_id: simhash.fingerprint(r.text) for r in docs.collect()}
    expected = brute_components(prints)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {k: (f"{prints[k]:016x}", expected[k]) for k in prints}
    assert len(got) == docs.count()


def test_fingerprint_by_its_definition():
    """Bit by bit, from hashes of joined words."""
    from xxhash import xxh64
    texts = ["One two  three\tFOUR five six seven", "a b", "É é A", "x " * 500, "", None]
    for text in texts:
        words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").split(" ") if w]
        parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        values = [xxh64(p.encode(), seed=42).intdigest() for p in parts]
        expected = sum(1 << bit for bit in range(64) if 2 * sum(v >> bit & 1 for v in values) > len(values))
        assert simhash.fingerprint(text) == expected


def test_crowded_fingerprints_are_linked_exactly(spark):
    rng = np.random.default_rng(3)
    values = {0, 2**64 - 1}
    for centre in rng.integers(0, 2**63, 6).tolist():
        for _ in range(60):
            value = centre
            for bit in rng.integers(0, 64, rng.integers(0, 6)).tolist():
                value ^= 1 << bit
            values.add(value)
    signed = {v: v - 2**64 if v >= 2**63 else v for v in values}
    links = simhash.fingerprint_links(spark.createDataFrame([(s,) for s in signed.values()], "fp long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    expected = brute_components({signed[v]: v for v in values})
    pairs = lambda of: {frozenset(k for k in signed.values() if of(k) == c) for c in map(of, signed.values())}
    assert pairs(lambda k: found.get(k, k)) == pairs(expected.get)


def test_components_of_a_chain_and_of_nothing(spark):
    order = np.random.default_rng(1).permutation(80).tolist()
    edges = [*zip(order, order[1:]), (5, 5), (100, 101), (101, 100), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(80), 0), 100: 100, 101: 100}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_crowded_key_is_looked_up_in_several_tasks(spark):
    """A line that nearly all documents have, and equal texts longer than a block."""
    from parley.operators.spread import join_spread
    from pyspark.sql import functions as F
    rows = spark.range(4000).selectExpr("if(id % 10 = 0, id, -1) as key", "id as doc_id")
    counts = rows.groupBy("key").count().hint("merge")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    used = lambda joined: joined.where("key = -1").groupBy(F.spark_partition_id()).count().count()
    assert used(rows.join(counts, "key")) == 1 < used(join_spread(rows, counts, ["key"], F.col("doc_id")))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    docs = spark.range(200).selectExpr("id as doc_id", f"concat('a line that all share\n', repeat('long ', {exact_dedup.BLOCK_BYTES // 3})) as text")
    for result in (line_dedup.drop_shared_lines(docs), exact_dedup.exact_duplicates(docs)):
        assert "_part" in result._jdf.queryExecution().optimizedPlan().toString()
    assert line_dedup.drop_shared_lines(docs).agg({"n_dropped": "sum"}).first()[0] == 2 * 199
    assert {(r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(docs).collect()} == {(0, 200)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    for job in (line_dedup.drop_shared_lines, exact_dedup.exact_duplicates, simhash.near_duplicates):
        assert job(none).count() == 0
