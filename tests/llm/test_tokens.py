"""Sampled pieces and packed sequences against the tokenizer libraries."""

from collections import Counter
from zlib import crc32

import numpy as np
import oracle
from parley.llm import packing, queries, sentencepiece_sampling
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

ODD = [(1, None), (2, ""), (3, " "), (4, "  two  spaces \n tab\t "), (5, "中文 emoji 🙂 x▁y \x00"), (6, "_9 a_b1 été́ don't"), (7, "y" * 9000),
       (8, "The <|endoftext|> sign, İstanbul ΣΑΣ & 1,234.5 été,, WORDS!"), (None, "no id"), (9, "twice"), (9, "twice"),
       (10, "a\x1fb \x1c c\x1d\x1d\td\x1e\n\x1f"), (11, "\x1c"), (12, "a\x85b\xa0c\u2003d\u2028e\u3000f")]


def test_sampled_pieces_decode_to_the_text(spark):
    path = queries.tokenizer_file(queries.PIECE_MODEL)
    model = SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame(ODD, "doc_id long, text string").repartition(3)
    rows = sentencepiece_sampling.encode_sampled(docs, path).collect()
    assert all(r.lossless and len(r.piece_ids) == r.n_pieces for r in rows)
    texts = Counter((i, t or "") for i, t in ODD)
    assert Counter((r.doc_id, model.decode(r.piece_ids)) for r in rows) == texts
    again = spark.createDataFrame([(r.doc_id, r.piece_ids) for r in rows], "doc_id long, piece_ids array<int>")
    assert Counter(map(tuple, sentencepiece_sampling.decode(again, path).collect())) == texts


def test_samples_repeat_by_key_and_differ_by_seed(spark):
    path = queries.tokenizer_file(queries.PIECE_MODEL)
    docs = queries.table(spark, oracle.data_dir("sf0.001"), "documents")
    ids = lambda df, **k: {r.doc_id: r.piece_ids for r in sentencepiece_sampling.encode_sampled(df, path, **k).collect()}
    first = ids(docs)
    assert first == ids(docs.repartition(5)) != ids(docs, seed=1)


def test_segmentations_are_drawn_with_their_probability():
    lattice = sentencepiece_sampling.PieceLattice(queries.tokenizer_file(queries.PIECE_MODEL))
    n = 20_000
    ids, counts = lattice.sample(["thing"] * n, np.arange(n, dtype=np.uint64) * 7919)
    drawn = Counter(tuple(x.tolist()) for x in np.split(ids, np.cumsum(counts)[:-1]))
    weight = {int(p): w for p, w in zip(lattice.ends_piece, lattice.log_weight)}
    text = {int(i): lattice.piece_bytes[s:s + z].tobytes().decode() for i, s, z in ((i, lattice.piece_starts[i], lattice.piece_sizes[i]) for i in weight if i > 258)}
    ways = lambda rest: [()] if not rest else [(i, *w) for i, t in text.items() if rest.startswith(t) for w in ways(rest[len(t):])]
    chance = {w: np.exp(sum(weight[i] for i in w)) for w in ways(" thing")}
    assert set(drawn) <= set(chance)
    for way, p in chance.items():
        p /= sum(chance.values())
        assert abs(drawn[way] / n - p) < 5 * np.sqrt(p / n) + 1e-3


def check_packed(rows, capacity):
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by)


def test_packed_documents_keep_their_ids(spark):
    path = queries.tokenizer_file(queries.PACKING_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    docs = spark.createDataFrame(ODD, "doc_id long, text string").unionAll(
        queries.table(spark, oracle.data_dir("sf0.001"), "documents").selectExpr("doc_id + 1000", "text")).cache()
    rows = packing.pack(packing.token_pieces(docs, path, 256, with_ids=True), 256).collect()
    got = Counter((r.doc_id, r.piece, r.start, tuple(r.ids), r.length, r.ids_crc32) for r in rows)
    expected = Counter()
    for r in docs.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        for k in range(0, len(ids), 256):
            cut = ids[k:k + 256]
            expected[(r.doc_id, k // 256, k, tuple(cut), len(cut), crc32(np.array(cut, "<u4").tobytes()))] += 1
    assert got == expected
    check_packed(rows, 256)


def test_packing_needs_hardly_more_sequences_than_tokens_fill(spark):
    rows = queries.packed_sequences(spark, oracle.data_dir("sf0.01")).collect()
    used = check_packed(rows, 4096)
    assert used <= 1 + 1.01 * sum(r.length for r in rows) / 4096


def test_plans_for_awkward_histograms():
    rng = np.random.default_rng(5)
    for lengths in ([3] * 7, [64], [33] * 10, [64] * 5 + [1] * 70, [40, 30, 24, 24, 10], rng.integers(1, 65, 999), [1] * 1000):
        histogram = np.bincount(lengths, minlength=65)
        plan, filled = packing.plan_places(histogram, 64), {}
        for p in plan.itertuples():
            for k in range(p.count):
                filled.setdefault(p.sequence + k, []).append((p.offset, p.length))
        for places in filled.values():
            ends = np.cumsum([n for _, n in sorted(places)])
            assert [o for o, _ in sorted(places)] == [0, *ends[:-1].tolist()] and ends[-1] <= 64
        assert (np.bincount([n for x in filled.values() for _, n in x], minlength=65) == histogram).all()
    assert packing.plan_places(np.zeros(65, int), 64).empty


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert sentencepiece_sampling.encode_sampled(none, queries.tokenizer_file(queries.PIECE_MODEL)).count() == 0
    assert packing.pack(packing.token_pieces(none, queries.tokenizer_file(queries.PACKING_TOKENIZER))).count() == 0


def test_remembered_words_stay_below_their_bound(monkeypatch):
    """Made-up unbroken strings, as encoded files have them."""
    from parley.llm import tokens
    rng = np.random.default_rng(0)
    long_words = [" ".join(rng.bytes(500).hex() for _ in range(100)) for _ in range(40)]
    encoder = tokens.WordEncoder(queries.tokenizer_file(queries.PACKING_TOKENIZER))
    lattice = sentencepiece_sampling.PieceLattice(queries.tokenizer_file(queries.PIECE_MODEL))
    monkeypatch.setattr(tokens, "KNOWN_BYTES", 1 << 20)
    monkeypatch.setattr(sentencepiece_sampling, "KNOWN_BYTES", 1 << 20)
    for text in long_words:
        ids, _ = encoder.encode([text])
        assert len(ids) == len(encoder.tokenizer.encode(text, add_special_tokens=False).ids)
        lattice.sample([text], np.zeros(1, np.uint64))
        assert encoder.held_bytes() <= 1 << 20 and lattice.held_bytes() <= 1 << 20
