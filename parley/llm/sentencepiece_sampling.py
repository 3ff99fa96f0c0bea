"""Sampled SentencePiece segmentations that can be reproduced and decoded without loss.

All ways to cut a text into pieces form a lattice. Filtering forward gives each position the total
weight of the ways that lead to it; sampling backward from the end then draws whole segmentations
with their exact probability. Draws come from a counter hashed with the row's key, so a row gets
the same segmentation in any batch, partition or rerun, and another seed gives another one.

Pieces hold either letters or other signs, each after optional spaces, so the lattice falls apart
into short runs of text. A worker filters each distinct run once and then samples all runs of a
batch side by side. Characters outside the vocabulary become byte pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .text import mixed, text_slices
from .tokens import Numbered, gather_runs

#: Word characters that are no letters.
_SIGNS = r"\d_²³¹¼½¾"
_RUN = re.compile(f" *(?:[^\\W{_SIGNS}]+|(?:[^\\w ]|[{_SIGNS}])+)| +")
#: What a worker may remember, in bytes; a run takes about so many besides its characters and edges.
KNOWN_BYTES, _RUN_BYTES = 128 << 20, 180


class PieceLattice:
    """The vocabulary of a model file with byte fallback, and the lattices of runs seen so far.

    ``sharpness`` is the power to which piece probabilities are raised: high values give the most
    likely segmentation nearly always, low ones vary more. Merge models rank their pieces instead
    of weighing them; there a piece's probability is taken to fall as one over its rank.
    """

    def __init__(self, path: str, sharpness: float = 1.0):
        model = SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        pieces = [model.id_to_piece(i).replace("▁", " ") for i in range(size)]
        scores = [model.get_score(i) for i in range(size)]
        byte_ids = [i for i in range(size) if model.is_byte(i)]
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        if len(byte_ids) != 256 or any(not _RUN.fullmatch(pieces[i]) for i in plain):
            raise ValueError(f"{path} lacks byte pieces, or has pieces that mix letters and other signs")
        weigh = (lambda s: -log(2 + min(-s, size))) if min(scores) < -1000 else float
        self._grow_tree({pieces[i]: (i, sharpness * weigh(scores[i])) for i in plain})
        self.first_byte, self.spelled = byte_ids[0], sharpness * -3 * log(size)
        texts = dict.fromkeys(range(size), b"") | {i: pieces[i].encode() for i in plain} | {i: bytes([k]) for k, i in enumerate(byte_ids)}
        self.piece_bytes = np.frombuffer(b"".join(texts.values()), np.uint8)
        self.piece_sizes = np.array([len(t) for t in texts.values()])
        self.piece_starts = np.cumsum(self.piece_sizes) - self.piece_sizes
        self._reset()

    def _grow_tree(self, weights: dict[str, tuple[int, float]]) -> None:
        """All pieces as a tree of characters: sorted (node, character) keys and where they lead."""
        nodes = Numbered()
        nodes[""]
        for piece in weights:
            for end in range(1, len(piece) + 1):
                nodes[piece[:end]]
        keys = np.array([nodes[t[:-1]] << 21 | ord(t[-1]) for t in nodes if t])
        order = np.argsort(keys)
        self.keys, self.leads = keys[order], order + 1
        self.ends_piece = np.array([weights.get(t, (-1, 0.0))[0] for t in nodes])
        self.log_weight = np.array([weights.get(t, (-1, 0.0))[1] for t in nodes])

    def _reset(self) -> None:
        self.numbers, self.characters = Numbered(), 0
        # A node stands after each character of each run. Its edges lead back over one piece each
        # and lie together; ``chance`` is cumulated over them and -1 stands for a run's start.
        self.last_node, self.first_edge = np.empty(0, np.int64), np.zeros(1, np.int64)
        self.chance, self.piece, self.back = np.empty(0, np.float32), np.empty(0, np.int32), np.empty(0, np.int32)

    def held_bytes(self) -> int:
        """About how much memory the remembered runs take."""
        arrays = (self.last_node, self.first_edge, self.chance, self.piece, self.back)
        return self.characters + _RUN_BYTES * len(self.numbers) + sum(a.nbytes for a in arrays)

    def _edges(self, codes: np.ndarray, run_end: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every piece found in the characters ``codes``: first and last character, piece, log weight."""
        start, node, depth, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), 0, []
        while len(start):
            key = node << 21 | codes[start + depth]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[at] == key
            if depth == 0:  # a character that is no piece is spelled in bytes
                whole = hit & (self.ends_piece[self.leads[at]] >= 0)
                odd = start[~whole]
                found.append((odd, odd, -1 - codes[odd], np.full(len(odd), self.spelled)))
            start, node = start[hit], self.leads[at[hit]]
            full = self.ends_piece[node] >= 0
            found.append((start[full], start[full] + depth, self.ends_piece[node[full]], self.log_weight[node[full]]))
            depth += 1
            more = start + depth < run_end[start]
            start, node = start[more], node[more]
        return tuple(np.concatenate(x) for x in zip(*found))

    def _learn(self, runs: list[str]) -> None:
        """Filter new runs forward, position by position in all runs at once, and keep their edges."""
        sizes = np.array([len(r) for r in runs])
        self.characters += int(sizes.sum())
        codes = np.frombuffer("".join(runs).encode("utf-32-le"), "<u4").astype(np.int64)
        run_end = np.repeat(np.cumsum(sizes), sizes)
        run_start = run_end - np.repeat(sizes, sizes)
        start, end, piece, weight = self._edges(codes, run_end)
        place = end - run_start[end]
        order = np.lexsort((start, end, place))
        start, end, piece, weight, place = (x[order] for x in (start, end, piece, weight, place))
        before = np.where(start == run_start[start], -1, start - 1)
        total, chance = np.zeros(len(codes) + 1), np.empty(len(end))  # the last total, 0, is that of a run's start
        cuts = np.concatenate([[0], np.cumsum(np.bincount(place))])
        for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
            way, here = total[before[a:b]] + weight[a:b], end[a:b]
            first = np.flatnonzero(np.concatenate([[True], here[1:] != here[:-1]]))
            owner = np.repeat(np.arange(len(first)), np.diff(np.concatenate([first, [b - a]])))
            top = np.maximum.reduceat(way, first)
            part = np.exp(way - top[owner])
            summed = np.add.reduceat(part, first)
            total[here[first]] = top + np.log(summed)
            upto = np.cumsum(part / summed[owner])
            chance[a:b] = upto - owner
        order = np.argsort(end, kind="stable")
        nodes, edges = len(self.first_edge) - 1, len(self.chance)
        counts = np.bincount(end, minlength=len(codes))
        chance = chance[order]
        chance[np.cumsum(counts) - 1] = 2.0  # the last edge takes whatever rounding leaves
        self.last_node = np.concatenate([self.last_node, nodes + np.cumsum(sizes) - 1])
        self.first_edge = np.concatenate([self.first_edge, edges + np.cumsum(counts)])
        self.chance = np.concatenate([self.chance, chance.astype(np.float32)])
        self.piece = np.concatenate([self.piece, piece[order].astype(np.int32)])
        self.back = np.concatenate([self.back, np.where(before < 0, -1, before + nodes)[order].astype(np.int32)])

    def sample(self, texts: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All texts' sampled piece ids in one array, and how many each text has."""
        known = len(self.numbers)
        runs = [_RUN.findall(" " + t) if t else [] for t in texts]
        rows = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(runs)), np.int64)
        if len(self.numbers) > known:
            self._learn([r for r, _ in zip(reversed(self.numbers), range(len(self.numbers) - known))][::-1])
        counts = np.array([len(r) for r in runs], np.int64)
        node = self.last_node[rows]
        place = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        draw = mixed(np.repeat(seeds.astype(np.uint64), counts) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        active, steps = np.arange(len(rows)), []
        while len(active):
            u = (draw >> np.uint64(40)).astype(np.float32) * np.float32(2.0 ** -24)
            edge = self.first_edge[node]
            late = np.flatnonzero(self.chance[edge] <= u)
            while len(late):
                edge[late] += 1
                late = late[self.chance[edge[late]] <= u[late]]
            steps.append((active, self.piece[edge]))
            node = self.back[edge]
            more = np.flatnonzero(node >= 0)
            active, node, draw = active[more], node[more], mixed(draw[more] + np.uint64(0xD1B54A32D192ED03))
        if self.held_bytes() > KNOWN_BYTES:
            self._reset()
        return self._in_order(steps, counts, len(rows))

    def _in_order(self, steps: list, counts: np.ndarray, n_runs: int) -> tuple[np.ndarray, np.ndarray]:
        """Pieces drawn from the end backward, put in reading order; characters spelled in bytes."""
        sizes = np.zeros(n_runs, np.int64)
        for active, _ in steps:
            sizes[active] += 1
        ends = np.cumsum(sizes)
        out = np.empty(int(sizes.sum()), np.int32)
        for k, (active, piece) in enumerate(steps):
            out[ends[active] - 1 - k] = piece
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])] if len(counts) else np.zeros(1, int)
        odd = np.flatnonzero(out < 0)
        if len(odd):
            spelled = [np.frombuffer(chr(-1 - c).encode(), np.uint8).astype(np.int32) + self.first_byte for c in out[odd].tolist()]
            extra = np.ones(len(out), np.int64)
            extra[odd] = [len(s) for s in spelled]
            at = np.cumsum(extra) - extra
            out = np.repeat(out, extra)
            out[gather_runs(at[odd], extra[odd])] = np.concatenate(spelled)
            bounds = np.concatenate([at, [len(out)]])[bounds]
        return out, np.diff(bounds)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The UTF-8 text of each run of ``counts`` ids; the space put before a text is taken off."""
        sizes = self.piece_sizes[ids]
        data = self.piece_bytes[gather_runs(self.piece_starts[ids], sizes)].tobytes()
        cuts = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])].tolist()
        return [data[a + 1:b] if b > a else b"" for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=2)
def piece_lattice(path: str, sharpness: float) -> PieceLattice:
    """The worker's lattices for a model file, kept between tasks."""
    return PieceLattice(path, sharpness)


def encode_sampled(docs: DataFrame, model: str, key: Column | str = "doc_id", seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """One row per row of ``docs``: doc_id, piece_ids (a sampled segmentation), n_pieces, lossless.

    ``key`` names what identifies a row; equal keys draw equal numbers, and so do all null keys.
    A null or empty text has no pieces. ``lossless`` says that decoding gave back the text, for a
    null one the empty text. ``model`` is the path of a SentencePiece model on every worker.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = piece_lattice(model, sharpness)
        for part in text_slices(batches, "text", 4 << 20):
            texts = [t or "" for t in part.column("text").to_pylist()]
            ids, counts = lattice.sample(texts, part.column("seed").to_numpy().view(np.uint64))
            same = [a == b.encode() for a, b in zip(lattice.decode(ids, counts), texts)]
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())), pa.array(counts, pa.int64()), pa.array(same)],
                ["doc_id", "piece_ids", "n_pieces", "lossless"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    key = F.col(key) if isinstance(key, str) else key
    return docs.select("doc_id", "text", F.xxhash64(F.lit(seed), key).alias("seed")).mapInArrow(
        run, f"doc_id {id_type}, piece_ids array<int>, n_pieces bigint, lossless boolean")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """(doc_id, text) from rows of (doc_id, piece_ids); a null list gives an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = piece_lattice(model, 1.0)
        for part in batches:
            lists = [np.array(x or [], np.int64) for x in part.column("piece_ids").to_pylist()]
            texts = lattice.decode(np.concatenate([np.empty(0, np.int64), *lists]), np.array([len(x) for x in lists], np.int64))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())], ["doc_id", "text"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "piece_ids").mapInArrow(run, f"doc_id {id_type}, text string")
