"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads UTF-8 bytes in both directions, gives every byte position a probability for
each language, and a document gets the mean over all its positions. One update gate per unit
decides how much of the state a byte replaces. Input weights are a table with a row per byte
value, so a step costs one small matrix product.

Texts are read in windows of a fixed number of bytes, many windows side by side, so long texts
need no more memory than short ones. Training (``fit``) runs backpropagation through time on a
bounded sample of windows; scoring (``with_language``) covers whole texts inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 128
HIDDEN = 8
#: At most so many windows of each language are used for training, one from a document.
WINDOWS_PER_LANGUAGE = 3000
UNKNOWN = "und"
_LETTER = r"\p{L}"
_SIDE_BY_SIDE = 4096


@dataclass
class ByteNetwork:
    """Learned languages and weights: per direction an input table and a recurrent matrix."""

    languages: list[str]
    tables: list[np.ndarray] = field(default_factory=list)
    recurrent: list[np.ndarray] = field(default_factory=list)
    output: np.ndarray | None = None
    bias: np.ndarray | None = None

    @classmethod
    def random(cls, languages: list[str], hidden: int, seed: int) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        normal = lambda scale, *shape: (scale * rng.standard_normal(shape)).astype(np.float32)
        return cls(languages, [normal(0.3, 2 * hidden, 256) for _ in range(2)],
                   [normal(0.2, 2 * hidden, hidden) for _ in range(2)],
                   normal(0.2, len(languages), 2 * hidden), np.zeros((len(languages), 1), np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [*self.tables, *self.recurrent, self.output, self.bias]

    def position_scores(self, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Scores (position, language, window) for ``windows`` (position, window) of bytes.

        ``keep`` collects, per direction and position, what training needs to go back in time.
        """
        steps, n = windows.shape
        hidden = self.recurrent[0].shape[1]
        scores = np.empty((steps, len(self.languages), n), np.float32)
        scores[:] = self.bias
        for way, (table, recurrent) in enumerate(zip(self.tables, self.recurrent)):
            out = np.ascontiguousarray(self.output[:, way * hidden:(way + 1) * hidden])
            state = np.zeros((hidden, n), np.float32)
            for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
                act = recurrent @ state
                act += table.take(windows[t], axis=1)
                np.tanh(act, out=act)
                gate, new = act[:hidden], act[hidden:]
                gate = 0.5 * gate + 0.5
                before, state = state, state + gate * (new - state)
                scores[t] += out @ state
                if keep is not None:
                    keep.append((way, t, before, gate, new, state))
        return scores

    def gradients(self, windows: np.ndarray, real: np.ndarray, target: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over ``real`` positions and its gradient for each of ``parameters()``."""
        hidden, kept = self.recurrent[0].shape[1], []
        error = _softmax(self.position_scores(windows, kept))
        right = error[:, target, np.arange(len(target))]
        loss = float(-(np.log(right + 1e-9) * real).sum() / real.sum())
        error[:, target, np.arange(len(target))] -= 1
        error *= (real / real.sum())[:, None, :]
        d_tables = [np.zeros_like(t) for t in self.tables]
        d_recurrent = [np.zeros_like(r) for r in self.recurrent]
        d_output, d_bias = np.zeros_like(self.output), error.sum(axis=(0, 2))[:, None]
        acts = np.empty((len(windows), 2 * hidden, windows.shape[1]), np.float32)
        for way in (1, 0):
            cols = slice(way * hidden, (way + 1) * hidden)
            later = np.zeros((hidden, windows.shape[1]), np.float32)
            for _, t, before, gate, new, state in reversed([k for k in kept if k[0] == way]):
                later += self.output[:, cols].T @ error[t]
                d_output[:, cols] += error[t] @ state.T
                acts[t, :hidden] = later * (new - before) * 2 * gate * (1 - gate)
                acts[t, hidden:] = later * gate * (1 - new * new)
                d_recurrent[way] += acts[t] @ before.T
                later = later * (1 - gate) + self.recurrent[way].T @ acts[t]
            flat = windows.ravel()
            for unit in range(2 * hidden):
                d_tables[way][unit] = np.bincount(flat, acts[:, unit].ravel(), 256)
        return loss, [*d_tables, *d_recurrent, d_output, d_bias.astype(np.float32)]

    def document_scores(self, texts: list[bytes]) -> np.ndarray:
        """Mean probability of each language over all byte positions, a row for each text."""
        sizes = np.array([len(t) for t in texts])
        n_windows = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(len(texts)), n_windows)
        flat = np.frombuffer(b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, n_windows.tolist())), np.uint8)
        windows = flat.reshape(-1, WINDOW)
        first = np.cumsum(n_windows) - n_windows
        length = np.minimum(WINDOW, sizes[owner] - (np.arange(len(owner)) - first[owner]) * WINDOW)
        total = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), _SIDE_BY_SIDE):
            part = slice(start, start + _SIDE_BY_SIDE)
            odds = _softmax(self.position_scores(np.ascontiguousarray(windows[part].T)))
            if (length[part] < WINDOW).any():
                odds *= (np.arange(WINDOW)[:, None] < length[part])[:, None, :]
            sums = odds.sum(axis=0)
            for k in range(len(self.languages)):
                total[:, k] += np.bincount(owner[part], sums[k], len(texts))
        return total / np.maximum(sizes, 1)[:, None]


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def train(texts: list[str], languages: list[str], hidden: int = HIDDEN, steps: int = 240, batch: int = 256,
          rate: float = 0.02, seed: int = 7) -> ByteNetwork:
    """Fit a network to short texts with Adam; languages are drawn equally often."""
    names = sorted(set(languages))
    network = ByteNetwork.random(names, hidden, seed)
    if not names:
        return network
    data = [t.encode()[:WINDOW] for t in texts]
    bytes_ = np.frombuffer(b"".join(t.ljust(WINDOW, b"\0") for t in data), np.uint8).reshape(-1, WINDOW)
    length, target = np.array([len(t) for t in data]), np.array([names.index(x) for x in languages])
    of = [np.flatnonzero(target == k) for k in range(len(names))]
    rng = np.random.default_rng(seed)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in network.parameters()]
    for step in range(1, steps + 1):
        pick = np.concatenate([rng.choice(rows, max(1, batch // len(names))) for rows in of])
        real = (np.arange(WINDOW)[:, None] < length[pick]).astype(np.float32)
        _, grads = network.gradients(np.ascontiguousarray(bytes_[pick].T), real, target[pick])
        norm = np.sqrt(sum(float((g * g).sum()) for g in grads))
        speed = rate * min(1.0, 1.0 / (norm + 1e-9)) if norm > 1 else rate
        for p, g, (m, v) in zip(network.parameters(), grads, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= speed * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return network


def fit(labelled: DataFrame, per_language: int = WINDOWS_PER_LANGUAGE, hidden: int = HIDDEN) -> ByteNetwork:
    """Train on ``labelled`` (text, lang); rows with a null in either or without letters are left out.

    Each chosen text gives one window from a place its hash picks. Which texts are chosen also
    depends on their hash alone, so the same rows always give the same network. Copies of a text
    count once, both in the size of its language and in the sample, so they change neither.
    """
    rows = labelled.where("lang is not null").where(F.col("text").rlike(_LETTER)).select("lang", "text")
    counts = {r["lang"]: r["count"] for r in rows.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}
    if not counts:
        return train([], [])
    share = F.element_at(F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n)))), F.col("lang"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    place = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.lit(1), F.char_length("text") - WINDOW + 1)).cast("int") + 1
    sample = (rows.where(draw < share).select("lang", F.substring("text", place, F.lit(WINDOW)).alias("text"))
              .distinct().toPandas().sort_values(["lang", "text"]).groupby("lang").head(2 * per_language))
    return train(sample["text"].tolist(), sample["lang"].tolist(), hidden)


def with_language(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``docs`` with lang_pred and score, the mean probability of that language over the text.

    A null text or one without letters is ``und`` with score 0, and so is every text if the
    network has learned no language. Columns of these names are replaced.
    """
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            language, score = np.full(len(part), UNKNOWN, object), np.zeros(len(part))
            known = [i for i, t in enumerate(part) if t and network.languages]
            block, size = [], 0
            for i in [*known, None]:
                if i is not None:
                    block.append((i, part.iat[i].encode()))
                    size += len(block[-1][1])
                if block and (i is None or size > 4 << 20):
                    odds = network.document_scores([t for _, t in block])
                    rows = [k for k, _ in block]
                    language[rows] = np.array(network.languages, object)[odds.argmax(axis=1)]
                    score[rows] = np.clip(odds.max(axis=1), 0, 1)
                    block, size = [], 0
            yield pd.DataFrame({"lang": language, "score": score})

    found = F.pandas_udf(predict, "lang string, score double")
    return (docs.withColumn("_language", found(F.when(F.col("text").rlike(_LETTER), F.col("text"))))
            .withColumns({"lang_pred": F.col("_language.lang"), "score": F.col("_language.score")}).drop("_language"))
