"""Exact similarity join of word-shingle sets, filtered under several orders of the shingles.

Two sets with a Jaccard similarity of at least t share a shingle among the first
``n - ceil(t n) + 1`` of each, whatever order all shingles are put in. Candidates must pass this test
under several orders before their whole sets are compared: an index of the first shingles of one
order finds them, the tasks that get their texts test the other orders.

All orders put the most frequent shingles last, so a passage that many documents repeat brings no
candidates unless it fills most of a document. They are counted among the first shingles in plain
hash order, where they would do harm. Which ones are known changes how much work there is, never the
result.

Candidates are compared in blocks of texts, not as single pairs, and each comparison of two blocks
returns only as many links as connect what is similar. Before the index is built, texts are compared
in small groups that share a leading shingle; a large group of near copies then is one component
already, and only pairs of different components remain to be looked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from parley.operators.spread import join_spread
from parley.plans.storage import cut_lineage, remove_scratch

from .components import connected_components
from .text import mixed, text_slices
from .tokens import gather_runs

WORDS = 5
PERCENT = 80
ORDERS = 3
#: So many of the most frequent shingles are remembered and put last.
FREQUENT = 1 << 18
#: Leading shingles of each order under which a text looks for its first partner.
HEADS = 2
#: Blocks hold texts of about so many shingles together; a short text counts as a few hundred.
BLOCK_SHINGLES, LEAST_SHINGLES = 50_000, 256
#: Components of so many texts get blocks of their own, which need not be compared with each other.
LARGE_COMPONENT = 64
#: Up to so many texts to compare, their keys (16 bytes each) are sent to all tasks.
BROADCAST_TEXTS = 500_000
_KNOWN_WORDS, _KNOWN_BYTES = 200_000, 48


class WordHashes(dict):
    """Hashes of words; only short ones are remembered, and only so many."""

    def __missing__(self, word: bytes) -> int:
        value = xxh64_intdigest(word)
        if len(word) <= _KNOWN_BYTES:
            if len(self) >= _KNOWN_WORDS:
                self.clear()
            self[word] = value
        return value


def _sorted_within(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The order that sorts ``values`` by their upper 48 bits within each owner; owners are numbered below 65,536."""
    return np.argsort(owner.astype(np.uint64) << np.uint64(48) | values >> np.uint64(16))


def shingle_sets(texts: list[str | None], known: WordHashes, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, text after text and sorted in each, and how many each has.

    Words are what stands between ASCII white space, A-Z in lower case. A text of fewer words than
    ``size`` is one shingle; a null text or one without words has none.
    """
    words = [(t or "").encode().lower().split() for t in texts]
    counts = np.array([len(w) for w in words], np.int64)
    hashes = np.fromiter(map(known.__getitem__, chain.from_iterable(words)), np.uint64, int(counts.sum()))
    per_text = np.where(counts >= size, counts - size + 1, counts > 0)
    first = gather_runs(np.cumsum(counts) - counts, per_text)
    owner = np.repeat(np.arange(len(texts)), per_text)
    length = np.minimum(counts, size)[owner]
    found = length.astype(np.uint64)
    for i in range(size):
        longer = length > i
        found = np.where(longer, mixed(found + hashes[np.where(longer, first + i, first)]), found)
    order = _sorted_within(found, owner)
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.bincount(owner[new], minlength=len(texts))


def needed(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles a set of each size must at least share with a similar one."""
    return -(-sizes * percent // 100)


class ShingleOrders:
    """Several orders of all shingles: by how frequent they are known to be, then by a hash of each order."""

    def __init__(self, frequent: np.ndarray, counts: np.ndarray):
        order = np.argsort(frequent)
        self.frequent = frequent[order]
        self.level = 1 + np.log2(np.maximum(counts[order], 1)).astype(np.uint64)

    def first(self, shingles: np.ndarray, sizes: np.ndarray, number: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """The first shingles of each set in order ``number``, as 32-bit hashes, and how many there are."""
        rank = mixed(shingles + np.uint64(number)) >> np.uint64(6)
        if len(self.frequent):
            short = shingles.astype(np.uint32)
            at = np.minimum(np.searchsorted(self.frequent, short), len(self.frequent) - 1)
            rank |= np.where(self.frequent[at] == short, self.level[at], np.uint64(0)) << np.uint64(58)
        order = _sorted_within(rank, np.repeat(np.arange(len(sizes)), sizes))
        kept = np.where(sizes > 0, sizes - needed(sizes, percent) + 1, 0)
        return shingles[order[gather_runs(np.cumsum(sizes) - sizes, kept)]].astype(np.uint32).view(np.int32), kept


def _distinct_rows(part: pa.RecordBatch) -> np.ndarray:
    """Whether a row is the first of the batch with its text."""
    nodes = part.column("node").to_numpy()
    first = np.zeros(len(nodes), bool)
    first[np.unique(nodes, return_index=True)[1]] = True
    return first


def frequent_shingles(rows: DataFrame, size: int, percent: int) -> ShingleOrders:
    """Orders that know which shingles many of the ``rows`` (node, text) have among their first ones in plain hash order."""
    plain = ShingleOrders(np.empty(0, np.uint32), np.empty(0, np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for part in text_slices(batches, "text"):
            texts = part.filter(pa.array(_distinct_rows(part))).column("text").to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array(plain.first(*shingle_sets(texts, known, size), 0, percent)[0])], ["shingle"])

    top = (rows.mapInArrow(run, "shingle int").groupBy("shingle").count().where("count > 2")
           .orderBy(F.desc("count"), "shingle").limit(FREQUENT).toPandas())
    return ShingleOrders(top["shingle"].to_numpy(np.int32).view(np.uint32), top["count"].to_numpy(np.int64))


def _first_shingles(rows: DataFrame, orders: ShingleOrders, size: int, percent: int, n_orders: int) -> DataFrame:
    """(doc_id, node, n_shingles, heads, first) for every row of ``rows`` (doc_id, node, text).

    ``first`` has the first shingles of one order, ``heads`` a few leading ones of every order. Of rows
    with one text in a batch only the first gets its shingles; the lists of the others are empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for part in text_slices(batches, "text"):
            shingles, sizes = shingle_sets(part.column("text").to_pylist(), known, size)
            new = _distinct_rows(part)
            own, own_sizes = shingles[np.repeat(new, sizes)], np.where(new, sizes, 0)
            lists = [orders.first(own, own_sizes, i, percent) for i in range(n_orders)]
            top = [np.minimum(HEADS, counts) for _, counts in lists]
            heads = [values[gather_runs(np.cumsum(counts) - counts, n)] for (values, counts), n in zip(lists, top)]
            row = np.concatenate([np.repeat(np.arange(len(sizes)), n) for n in top])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("node"), pa.array(sizes, pa.int64()),
                 _lists(np.concatenate(heads)[np.argsort(row, kind="stable")], sum(top)), _lists(*lists[0])],
                ["doc_id", "node", "n_shingles", "heads", "first"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, node bigint, n_shingles bigint, heads array<int>, first array<int>")


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values))


def shared_counts(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many shingles each two of the given sets share, as a matrix."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, column, times = np.unique(shingles, return_inverse=True, return_counts=True)
    common = times[column] > 1
    owner, column = owner[common], (np.cumsum(times > 1) - 1)[column[common]]
    order, total = np.argsort(column, kind="stable"), np.zeros((len(sizes), len(sizes)))
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        has = np.zeros((len(sizes), 4096), np.float32)
        has[owner[part], column[part] - start] = 1
        total += has @ has.T
    return total.astype(np.int64)


def _worth_comparing(sizes: np.ndarray, roots: np.ndarray, percent: int) -> np.ndarray:
    """Which sets are of like size and not known to be of one component, as a matrix."""
    return (sizes[:, None] * 100 >= sizes * percent) & (sizes * 100 >= sizes[:, None] * percent) & (roots[:, None] != roots)


def similar_sets(shingles: np.ndarray, sizes: np.ndarray, roots: np.ndarray, orders: ShingleOrders, n_orders: int, percent: int) -> np.ndarray:
    """Which of the given sets with different roots are similar, as a matrix: first the test of every order, then whole sets."""
    similar = _worth_comparing(sizes, roots, percent)
    for i in range(n_orders + 1):
        rows = np.flatnonzero(similar.any(axis=1))
        if not len(rows):
            break
        few = np.ix_(rows, rows)
        n, own = sizes[rows], shingles[gather_runs((np.cumsum(sizes) - sizes)[rows], sizes[rows])]
        if i < n_orders:
            similar[few] &= shared_counts(*orders.first(own, n, i, percent)) > 0
        else:
            shared = shared_counts(own, n)
            similar[few] &= 100 * shared >= percent * (n[:, None] + n - shared)
    return similar


def _connecting(similar: np.ndarray) -> Iterator[tuple[int, int]]:
    """As few pairs as connect what ``similar`` connects: each set with the first of its component."""
    left = similar.any(axis=1)
    while left.any():
        first = int(left.argmax())
        reached = np.zeros(len(left), bool)
        reached[first], new = True, np.array([first])
        while len(new):
            new = np.flatnonzero(similar[new].any(axis=0) & ~reached)
            reached[new] = True
        left &= ~reached
        reached[first] = False
        yield from ((first, int(k)) for k in np.flatnonzero(reached))


def promising_sets(first: np.ndarray, kept: np.ndarray, sizes: np.ndarray, roots: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may be similar to one with another root, judged by their first shingles in one order.

    Similar sets of n and m shingles share at least o = percent (n + m) / (100 + percent), so each lacks at
    most n - o of its shingles in the other. Of two sets the one whose first shingles end earlier has no
    more than that many of them missing among the other's first ones.
    """
    least = -(-percent * (sizes[:, None] + sizes) // (100 + percent))
    spare = kept - sizes
    enough = np.maximum(np.minimum(spare[:, None], spare) + least, 1)
    near = shared_counts(first, kept) >= enough
    return (near & _worth_comparing(sizes, roots, percent)).any(axis=1)


def _members(units: DataFrame, texts: DataFrame, rows: DataFrame, columns: list[str]) -> DataFrame:
    """(unit, members): node, root and the ``columns`` of the row of each text of a unit (unit, node, root).

    ``texts`` (node, doc_id) says in which row a text is found. Each text is sent to its units straight from its row.
    """
    wanted = units.groupBy("node").agg(F.collect_set(F.struct("unit", "root")).alias("places")).join(texts.select("node", "doc_id"), "node")
    if units.select("node").distinct().count() <= BROADCAST_TEXTS:
        wanted = F.broadcast(wanted)
    place = wanted.select(F.col("node").alias("at"), F.col("doc_id").alias("of"), "places")
    found = rows.join(place, (F.col("node") == F.col("at")) & F.col("doc_id").eqNullSafe(F.col("of"))).select("node", *columns, F.explode("places").alias("place"))
    return found.groupBy("place.unit").agg(F.collect_list(F.struct("node", "place.root", *columns)).alias("members"))


def _promising(units: DataFrame, texts: DataFrame, prints: DataFrame, percent: int) -> DataFrame:
    """Those rows of ``units`` (unit, node, root) whose text may be similar to one of the unit with another root."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for unit, members in zip(batch.column("unit").to_pylist(), batch.column("members")):
                first, nodes, roots = (members.values.field(name) for name in ("first", "node", "root"))
                near = promising_sets(first.flatten().to_numpy(), first.value_lengths().to_numpy().astype(np.int64), members.values.field("n_shingles").to_numpy(),
                                      roots.to_numpy(), percent)
                found += [(unit, node, root) for node, root in zip(nodes.to_numpy()[near].tolist(), roots.to_numpy()[near].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in range(3)], ["unit", "node", "root"])

    return _members(units, texts, prints.where(F.size("first") > 0), ["n_shingles", "first"]).mapInArrow(run, "unit bigint, node bigint, root bigint").distinct()


def _links(units: DataFrame, texts: DataFrame, rows: DataFrame, orders: ShingleOrders, size: int, percent: int, n_orders: int) -> DataFrame:
    """Links (a, b) that connect the similar texts of each unit (unit, node, root), as far as their roots differ."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            found = []
            for members in batch.column("members"):
                nodes, parts = members.values.field("node").to_pylist(), members.values.field("text").to_pylist()
                shingles, sizes = shingle_sets(parts, known, size)
                similar = similar_sets(shingles, sizes, members.values.field("root").to_numpy(), orders, n_orders, percent)
                found += [(nodes[i], nodes[j]) for i, j in _connecting(similar)]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return _members(units, texts, rows, ["text"]).select("members").mapInArrow(run, "a bigint, b bigint").distinct()


def _dealt(nodes: DataFrame, keys: list[str]) -> DataFrame:
    """``nodes`` (node, n, ...) with ``block``: those with equal ``keys``, in parts of bounded size."""
    weight = F.sum(F.greatest("n", F.lit(LEAST_SHINGLES)))
    parts = nodes.groupBy(*keys).agg(F.ceil(weight / BLOCK_SHINGLES).alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    return join_spread(nodes, parts, keys, F.col("node")).withColumn("block", F.xxhash64(*keys, part)).drop("parts")


def _of_several_components(index: DataFrame, *keys: str) -> DataFrame:
    """Those rows of ``index`` (node, root, ...) whose ``keys`` are found with several roots, with the lowest node that has them.

    With a column ``early``, rows that are not early only count together with an early one of another root.

    A window needs the rows of a key in one place, but moves them only once. A shingle has one row per text at
    most, a small part of an index that holds many shingles of every text.
    """
    same = Window.partitionBy(*keys)
    lowest = [F.min("node").over(same).alias("low"), F.min("root").over(same).alias("x"), F.max("root").over(same).alias("y")]
    if "early" not in index.columns:
        return index.select("*", *lowest).where("x < y").drop("x", "y")
    root = F.when(F.col("early"), F.col("root"))
    lowest += [F.min(root).over(same).alias("early_x"), F.max(root).over(same).alias("early_y")]
    return (index.select("*", *lowest).where("x < y and (early or early_x <> root or early_y <> root)")
            .drop("x", "y", "early_x", "early_y"))


def _is_early(place: Column, n: Column, percent: int) -> Column:
    """Whether a set of ``n`` shingles can meet one of its own size or larger first at ``place`` (from 0) of its order.

    Similar sets of n and m shingles share at least o = percent (n + m) / (100 + percent). The first one they share
    has at least o - 1 others behind it in both, so in the smaller set it stands at n - o or before.
    """
    return place <= n - F.ceil(2 * percent * n / (100 + percent))


def near_duplicate_sets(docs: DataFrame, size: int = WORDS, percent: int = PERCENT, n_orders: int = ORDERS) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id.

    Rows are linked if their sets of ``size``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100; ``component_id`` is the smallest ``doc_id`` reachable over links, the row's own
    included (null ids don't count). Rows without words are linked with nothing. Other columns of
    ``docs`` are not carried over. Texts and shingles are told apart by 64-bit hashes.
    """
    spark, scratch = docs.sparkSession, []

    def kept(df: DataFrame, purpose: str) -> DataFrame:
        stored, folder = cut_lineage(df, spark, purpose)
        scratch.append(folder)
        return stored

    rows = docs.select("doc_id", F.xxhash64("text").alias("node"), "text")
    orders = frequent_shingles(rows.select("node", "text"), size, percent)
    prints = kept(_first_shingles(rows, orders, size, percent, n_orders), "first-shingles")
    listed = F.size("first") > 0
    texts = kept(prints.where("n_shingles > 0").groupBy("node").agg(
        F.min(F.when(listed, F.col("doc_id"))).alias("doc_id"), F.min("doc_id").alias("first_doc"), F.max("n_shingles").alias("n")), "texts")

    def links(units: DataFrame) -> DataFrame:
        near = kept(_promising(kept(units, "units"), texts, prints, percent), "near-units")
        return kept(_links(near, texts, rows, orders, size, percent, n_orders), "links")

    # Texts that have a leading shingle in common are compared in groups, each with the smallest of them.
    heads = prints.where(listed).select("node", F.col("n_shingles").alias("n"), F.explode(F.array_distinct("heads")).alias("shingle"))
    hubs = heads.groupBy("shingle").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last").drop("last")
    groups = _dealt(join_spread(heads, hubs, ["shingle"], F.col("node")).where("node <> hub").select("node", "n", "hub").distinct(), ["hub"])
    near = links(groups.select(F.col("block").alias("unit"), F.explode(F.array("node", "hub")).alias("node")).distinct().withColumn("root", F.col("node")))
    roots = connected_components(near)

    # The index: first shingles that texts of different components and of like size have.
    placed = texts.join(roots, "node", "left").select(F.col("node").alias("at"), F.col("doc_id").alias("of"), "n", F.coalesce("component", "node").alias("root"))
    index = (prints.where(listed).join(placed, (F.col("node") == F.col("at")) & F.col("doc_id").eqNullSafe(F.col("of")))
             .select("node", "n", "root", F.posexplode("first").alias("place", "shingle"))
             .withColumn("early", _is_early(F.col("place"), F.col("n"), percent)).drop("place"))
    # Similar sets are at most one step apart; the last digits keep rounding from making it two.
    step = F.floor(F.log("n") / (-np.log(percent / 100) * (1 + 1e-9))) if percent < 100 else F.col("n")
    # Only early shingles look for larger sets, which are those of the next step.
    steps = F.when(F.col("early"), F.array(step, step + 1)).otherwise(F.array(step))
    sized = _of_several_components(index, "shingle").drop("low").withColumn("step", F.explode(steps))
    entries = kept(_of_several_components(sized, "shingle", "step").withColumn("shingle", F.xxhash64("shingle", "step")).drop("step"), "entries")

    # Blocks of texts that meet under some shingle are compared, unless both are of one component.
    spots = entries.groupBy("node", "n", "root").agg(F.min("low").alias("label"))
    large = spots.groupBy("root").count().where(F.col("count") >= LARGE_COMPONENT).select("root", F.col("root").alias("home"))
    spots = spots.join(large, "root", "left").withColumn("home", F.coalesce("home", F.lit(0)))
    blocks = kept(_dealt(spots, ["label", "home"]).select("node", "root", "block", "home"), "blocks")
    at = (entries.select("shingle", "node", "early").join(blocks.drop("root"), "node")
          .groupBy("shingle", "block", "home").agg(F.max("early").alias("early")))
    other = at.select("shingle", F.col("block").alias("block_b"), F.col("home").alias("home_b"), F.col("early").alias("early_b"))
    met = (at.join(other, "shingle").where("block <= block_b and (home = 0 or home <> home_b) and (early or early_b)")
           .select("block", "block_b").distinct().select(F.xxhash64("block", "block_b").alias("unit"), F.explode(F.array_distinct(F.array("block", "block_b"))).alias("block")))
    roots = connected_components(near.unionAll(links(met.join(blocks, "block").select("unit", "node", "root"))))

    named = texts.join(roots, "node", "left").select("node", "first_doc", F.coalesce("component", "node").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    ids, _ = cut_lineage(named.join(smallest, "root").select("node", "component_id"), spark, "components")
    for folder in scratch[1:]:
        remove_scratch(spark, folder)
    result = prints.select("doc_id", "node", "n_shingles").join(ids, "node", "left")
    return result.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
