"""Words of many texts at once, as numbers into a short list of distinct words."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Python counts signs such as fractions and raised digits as parts of a word. Leaving them
# out from the start makes the pattern slow, so only the few words with one are cut again.
_WORD = re.compile(r"[^\W\d_]+")
_SIGNS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isalpha() and not c.isdecimal())
_LETTERS = re.compile(rf"[^\W\d_{_SIGNS}]+")
#: Bytes of text whose words are held at once; a longer text is held alone.
BLOCK_BYTES = 2_000_000


@dataclass
class WordBlock:
    """Words of the texts ``first`` to ``last`` (exclusive): ``codes`` index ``distinct``."""

    first: int
    last: int
    counts: np.ndarray
    codes: np.ndarray
    distinct: list[str]


def text_blocks(texts: Sequence[str | None] | pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts that hold at most ``max_bytes`` together, or one longer text.

    Each comes with the place of its first text; nulls become empty. Only one run at a time
    exists as Python strings.
    """
    column = texts if isinstance(texts, pa.Array) else pa.array(texts, type=pa.large_string())
    sizes = pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    first = size = 0
    for i, length in enumerate([*sizes.tolist(), max_bytes + 1]):
        if i > first and size + length > max_bytes:
            yield first, [text or "" for text in column.slice(first, i - first).to_numpy(zero_copy_only=False).tolist()]
            first, size = i, 0
        size += length
    # Workers stay alive between tasks; what they don't use now goes back to the system.
    pa.default_memory_pool().release_unused()


def word_blocks(texts: Sequence[str | None] | pa.Array) -> Iterator[WordBlock]:
    """The lower-cased runs of letters of whole texts; null is a text without words."""
    for first, block in text_blocks(texts):
        words = [_WORD.findall(text.lower()) for text in block]
        codes, distinct = pd.factorize(_flat(words))
        if not all(map(str.isalpha, distinct)):
            signed = {word for word in distinct if not word.isalpha()}
            words = [own if signed.isdisjoint(own) else [part for word in own for part in _LETTERS.findall(word)] for own in words]
            codes, distinct = pd.factorize(_flat(words))
        counts = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        yield WordBlock(first, first + len(block), counts, codes, list(distinct))


def _flat(words: list[list[str]]) -> np.ndarray:
    flat = np.empty(sum(map(len, words)), dtype=object)
    flat[:] = list(chain.from_iterable(words))
    return flat


class WordCache:
    """Results of a function of one word, kept for the words met so far.

    ``rows(words)`` gives one row for each word. The cache is emptied when it holds
    ``max_words``, so that it stays small however many distinct words there are.
    """

    def __init__(self, compute: Callable[[list[str]], np.ndarray], max_words: int = 120_000):
        self.compute, self.max_words = compute, max_words
        self.known: dict[str, int] = {}
        self.table: np.ndarray | None = None

    def rows(self, words: list[str]) -> np.ndarray:
        if len(self.known) > self.max_words:
            self.known, self.table = {}, None
        missing = [word for word in words if word not in self.known]
        if missing or self.table is None:
            fresh, used = self.compute(missing), len(self.known)
            if self.table is None:
                self.table = fresh[:0]
            if used + len(fresh) > len(self.table):
                room = np.zeros((max(2 * len(self.table), used + len(fresh)), *fresh.shape[1:]), dtype=fresh.dtype)
                room[:used] = self.table[:used]
                self.table = room
            self.table[used : used + len(fresh)] = fresh
            self.known.update(zip(missing, range(used, used + len(fresh)), strict=True))
        return self.table[np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))]


def sums_by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of the rows that belong to each text; 0 for texts without any."""
    sums = np.zeros((len(counts), values.shape[1]), dtype=np.float64)
    some = counts > 0
    if some.any():
        starts = np.cumsum(counts) - counts
        sums[some] = np.add.reduceat(values, starts[some], axis=0, dtype=np.float64)
    return sums
