"""Token ids of whole texts, with each distinct word encoded once per worker.

A tokenizer that never merges across white space gives a text the ids of its words one after
the other. Words repeat far more often than texts, so a worker keeps the ids of those it has
seen in flat arrays and builds a text's ids by lookup.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

#: What a worker may remember, in bytes; a word takes about so many besides its letters and ids.
KNOWN_BYTES, _WORD_BYTES = 128 << 20, 180
#: All characters at which ``str.split`` cuts.
_WHITE = [c for c in map(chr, range(0x3001)) if c.isspace()]
#: Letters that stay one character in lower case and in composed form, and marks after them.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?()&#$%*+-]*)")
#: Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_SIGNS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class Numbered(dict):
    """Gives each new key the next number."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


def gather_runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of all elements of the runs [start, start + size), run after run."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def _packed(ids: list[int]) -> bytes:
    """Ids as 32-bit numbers in one object, which the garbage collector need not follow."""
    return array("I", ids).tobytes()


class _Marks(dict):
    """Ids of runs of marks, encoded on first use."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, marks: str) -> bytes:
        ids = self[marks] = self.encode(marks)
        return ids


class WordEncoder:
    """Encodes texts with a tokenizer whose pieces never span white space."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        probe = "The words, 1 by 1; don't they?"
        if self._encode(probe) != b"".join(map(self._encode, probe.split())):
            raise ValueError(f"{path} joins words across white space")
        self.by_stem = all(self._encode(w + "&,") == self._stem(w.lower()) + self._encode("&,")
                           for w in ("Words", "Été", "ÀÖØÞÿß"))
        # Some control characters are white space to str.split but have ids here.
        self.solid = [c for c in _WHITE if self._encode(f"a{c}b") != self._encode("a") + self._encode("b")]
        self.word = re.compile(f"[^{re.escape(''.join(c for c in _WHITE if c not in self.solid))}]+")
        self._reset()

    def _encode(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _stem(self, stem: str) -> bytes:
        signs = stem if stem.isascii() else stem.encode().decode("latin-1").translate(_BYTE_SIGNS)
        return _packed([token.id for token in self.tokenizer.model.tokenize(signs)])

    def _reset(self) -> None:
        self.stems: dict[str, bytes] = {}
        self.marks = _Marks(self._encode)
        self.numbers, self.letters = Numbered(), 0
        self.ids, self.starts, self.sizes = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def held_bytes(self) -> int:
        """About how much memory the remembered words take."""
        return self.letters + _WORD_BYTES * len(self.numbers) + self.ids.nbytes

    def _words(self, text: str) -> list[str]:
        """The parts of a text between what the tokenizer takes as white space."""
        return self.word.findall(text) if any(c in text for c in self.solid) else text.split()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and the number of ids of each text."""
        known = len(self.numbers)
        words = [self._words(t) for t in texts]
        rows = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64)
        self._learn([w for w, _ in zip(reversed(self.numbers), range(len(self.numbers) - known))][::-1])
        sizes = self.sizes[rows]
        owner_end = np.cumsum([len(w) for w in words])
        ends = np.concatenate([[0], np.cumsum(sizes)])
        per_text = np.diff(ends[np.concatenate([[0], owner_end])]) if texts else np.empty(0, np.int64)
        found = self.ids[gather_runs(self.starts[rows], sizes)]
        if self.held_bytes() > KNOWN_BYTES:
            self._reset()
        return found, per_text

    def _learn(self, words: list[str]) -> None:
        """Encode new words. Plain ones share the ids of their stem, whatever its case and marks."""
        if not words:
            return
        self.letters += sum(map(len, words))
        odd, found = [], []
        for word in words:
            match = self.by_stem and _PLAIN.fullmatch(word)
            if match:
                stem, marks = match.groups()
                ids = self.stems.get(key := stem.lower())
                if ids is None:
                    ids = self.stems[key] = self._stem(key)
                found.append(ids + self.marks[marks] if marks else ids)
            else:
                odd.append(len(found))
                found.append(b"")
        if odd:
            for i, encoded in zip(odd, self.tokenizer.encode_batch([words[i] for i in odd], add_special_tokens=False)):
                found[i] = _packed(encoded.ids)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), np.uint32)])


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return WordEncoder(path)
