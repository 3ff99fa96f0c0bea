"""The shingle similarity join against all pairs of sets."""

from itertools import combinations

import numpy as np
import oracle
import pytest
from parley.llm import shingle_join

DOCS = "doc_id long, text string, node string, component_id int"


def plain_set(text: str | None, size: int = 5) -> set[tuple[bytes, ...]]:
    """A document's shingles as tuples of words, without hashes."""
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def all_pairs(docs: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets, root = {k: plain_set(t) for k, t in docs.items()}, {k: k for k in docs}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in combinations(sorted(docs), 2):
        x, y = sets[a], sets[b]
        if x and y and 4 * len(x) <= 5 * len(y) and 4 * len(y) <= 5 * len(x) and 100 * len(x & y) >= 80 * len(x | y):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {k: (len(sets[k]), find(k)) for k in docs}


def found(df) -> dict[int, tuple[int, int]]:
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_same_as_all_pairs(spark, scale):
    docs = spark.read.parquet(oracle.data_dir(scale) + "/documents.parquet")
    assert found(shingle_join.near_duplicate_sets(docs)) == all_pairs({r.doc_id: r.text for r in docs.collect()})


def test_chains_common_passages_and_sets_at_the_limit(spark):
    """Made-up texts: chains of edits, a passage in every text, copies in another case, and pairs at exactly 80 %."""
    rng = np.random.default_rng(5)
    word = lambda n: [f"w{i}" for i in rng.integers(0, 100_000, n)]
    passage, docs = word(60), {}
    for base in range(12):
        words = word(int(rng.integers(20, 120)))
        for _ in range(12):
            words = list(words)
            words[int(rng.integers(len(words)))] = word(1)[0]
            docs[len(docs)] = " ".join(words if base % 2 else passage + words)
    ten = word(13)
    docs |= {200: " ".join(ten), 201: " ".join(ten[:-1]), 202: " ".join(ten[1:]).upper(), 203: " ".join(ten[2:]), 204: None, 205: " \t", 206: "one two", 207: "ONE  two",
             208: "two one", 209: "", 210: docs[3].upper()}
    rows = [(k, t, "x", 1) for k, t in docs.items()]
    assert found(shingle_join.near_duplicate_sets(spark.createDataFrame(rows, DOCS))) == all_pairs(docs)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = "a b c d e f g"
    rows = [(2, text, "", 0), (2, text, "", 0), (None, text, "", 0), (5, text + " ", "", 0), (7, None, "", 0), (None, "", "", 0)]
    got = sorted((r.doc_id is None, r.doc_id or 0, r.n_shingles, r.component_id) for r in
                 shingle_join.near_duplicate_sets(spark.createDataFrame(rows, DOCS)).collect() if r.doc_id or r.n_shingles)
    assert got == [(False, 2, 3, 2), (False, 2, 3, 2), (False, 5, 3, 2), (False, 7, 0, 7), (True, 0, 3, 2)]
    assert shingle_join.near_duplicate_sets(spark.createDataFrame([], DOCS)).count() == 0


def test_index_rows_are_moved_once_and_known_components_left_out(spark):
    """Texts 1 to 3 share shingle 7, but 1 and 2 are of one component and only they share shingle 8."""
    index = spark.createDataFrame([(1, 1, 7, 4), (2, 1, 7, 4), (3, 3, 7, 4), (1, 1, 8, 4), (2, 1, 8, 4)], "node long, root long, shingle int, step int")
    met = shingle_join._of_several_components(shingle_join._of_several_components(index, "shingle").drop("low"), "shingle", "step")
    assert met._jdf.queryExecution().executedPlan().toString().count("Exchange hash") == 1
    assert sorted((r.node, r.shingle, r.low) for r in met.collect()) == [(1, 7, 1), (2, 7, 1), (3, 7, 1)]
    same = np.arange(10, dtype=np.int32)
    near = [shingle_join.promising_sets(np.tile(same, 2), np.array([10, 10]), np.array([45, 45]), np.array(roots), 80).tolist() for roots in ([1, 1], [1, 2])]
    assert near == [[False, False], [True, True]]


def test_sets_meet_only_where_the_smaller_one_is_early(spark):
    """Texts 1 and 2 share shingle 7 late in both orders and shingle 8 early in one; shingle 9 is early in one component only."""
    rows = [(1, 1, 7, False), (2, 2, 7, False), (1, 1, 8, True), (2, 2, 8, False), (3, 1, 8, False), (1, 1, 9, True), (3, 1, 9, False)]
    index = spark.createDataFrame(rows, "node long, root long, shingle int, early boolean")
    met = shingle_join._of_several_components(index, "shingle")
    assert sorted((r.node, r.shingle) for r in met.collect()) == [(1, 8), (2, 8)]


def test_the_first_common_shingle_is_early_in_the_smaller_set(spark):
    """In the latest place that is possible for a similar pair, for all sizes up to 60."""
    pairs = [(n, n - -(-80 * (n + m) // 180)) for n in range(1, 61) for m in range(n, 5 * n // 4 + 1)]
    places = spark.createDataFrame(pairs, "n long, place int")
    early = places.select("n", "place", shingle_join._is_early(places["place"], places["n"], 80).alias("early")).collect()
    assert all(r.early for r in early)
    last = {n: max(p for k, p in pairs if k == n) for n in range(1, 61)}
    beyond = spark.createDataFrame([(n, p + 1) for n, p in last.items()], "n long, place int")
    assert beyond.where(shingle_join._is_early(beyond["place"], beyond["n"], 80)).count() == 0
