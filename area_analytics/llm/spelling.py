"""Groups spelling variants: rare words that are one edit away from a much more frequent one.

Two words one edit apart agree before the edit and after it. So the vocabulary is dealt by
where the edit may lie: in the second half of a word, the words that share their first half
meet; in the first half, those that share their second half. A part of the vocabulary that
is still large is dealt again by halving the stretch of the edit.

Each part is a sorted list, scanned by depth: words that stand side by side and share a
prefix (their LCP says how long) share the rows of the edit matrix up to there, so each row
is computed once for a whole range of words. A row holds only the three cells next to the
diagonal. A range is skipped as soon as no cell allows a single edit any more.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from area_analytics.llm.sorted_groups import whole_groups
from area_analytics.llm.words import text_blocks
from area_analytics.workspace import checkpointed

#: Distinct words counted together before they are handed on.
WORDS_IN_BLOCK = 200_000
#: Words of one part beyond which it is dealt again.
DENSE_PART = 20_000
#: Words scanned together (a larger part is scanned alone), and pairs of word and range.
SCANNED_TOGETHER, STATES_TOGETHER = 100_000, 2_000_000


def count_words(documents: DataFrame, least_letters: int = 7) -> DataFrame:
    """``word, n``: how often each word of ``least_letters`` or more occurs in all texts.

    A word is a longest run of letters A-Z, a-z and U+00C0 to U+00FF; only A-Z are
    lower-cased. Null and empty texts have none. Only ``text`` is read.
    """
    run = re.compile(f"[A-Za-zÀ-ÿ]{{{least_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for _, block in text_blocks(batch.column("text")):
                for text in block:
                    counts.update(run.findall(text.encode("utf-8", "replace").lower().decode("utf-8")))
                if len(counts) > WORDS_IN_BLOCK:
                    yield _counted(counts)
                    counts = Counter()
        yield _counted(counts)

    texts = documents.select(F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(counts: Counter[str]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def spelling_variants(words: DataFrame, times_as_frequent: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``words`` (``word, n``).

    ``n_near`` counts the words that differ by exactly one inserted, deleted or replaced
    code point. ``form`` is the most frequent of these (ties: first in code-point order) if
    it occurs at least ``times_as_frequent`` times as often as the word, else null, and
    ``form_n`` its count. ``root`` is where the forms lead in the end: a form's own form and
    so on, or the word itself. Rows of the same word count as one with the sum of their
    ``n``; a null or empty word is left out. Other columns are not read.
    """
    if times_as_frequent < 2:
        raise ValueError("a form has to be more frequent than its variants, or forms run in circles")
    known = words.where(F.length("word") > 0).groupBy(F.col("word").cast("string").alias("word"))
    known = checkpointed(known.agg(F.sum("n").cast("bigint").alias("n")))
    near = near_words(known).groupBy("word")
    near = near.agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus_n"), "other")).alias("best"))
    found = known.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best")
    kept = -F.col("best.minus_n") >= F.col("n") * times_as_frequent
    found = found.select("*", F.when(kept, F.col("best.other")).alias("form"), F.when(kept, -F.col("best.minus_n")).alias("form_n"))
    found = checkpointed(found.drop("best"))
    roots = _roots(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(steps: DataFrame) -> DataFrame:
    """Follows ``word -> root`` to the end; each look doubles the length of the steps."""
    while True:
        steps = checkpointed(steps)
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(further, "root", "left_semi").isEmpty():
            return steps
        steps = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, other, other_n``: partial counts of near words, with candidates for the most frequent.

    ``words`` holds distinct words and their ``n``. Each pair of words one edit apart meets
    in one part only, named by the places where the edit may lie.
    """
    letters = F.length("word")
    shorter = F.explode(F.array(letters, letters - 1)).alias("letters")
    dealt = words.select("word", "n", shorter).where("letters > 0").withColumn("cut", F.expr("letters div 2"))
    stretches = F.array(_stretch(F.lit(0), F.col("cut")), _stretch(F.col("cut"), F.col("letters") + 1))
    dealt = _keyed(dealt.select("word", "n", "letters", F.explode(stretches).alias("edit")))
    parts = None
    while True:
        dealt = checkpointed(dealt)
        sizes = dealt.where("edit.last - edit.first > 1").groupBy("part").count().where(F.col("count") > DENSE_PART).select("part")
        sizes = checkpointed(sizes)
        if sizes.isEmpty():
            break
        sparse = dealt.join(sizes, "part", "left_anti")
        parts = sparse if parts is None else parts.unionByName(sparse)
        middle = F.expr("(edit.first + edit.last) div 2")
        halves = F.array(_stretch(F.col("edit.first"), middle), _stretch(middle, F.col("edit.last")))
        dealt = _keyed(dealt.join(sizes, "part", "left_semi").select("word", "n", "letters", F.explode(halves).alias("edit")))
    parts = dealt if parts is None else parts.unionByName(dealt)
    backward = F.col("edit.first") < F.col("letters") - F.col("edit.last")
    parts = parts.select(
        "part", F.when(backward, F.reverse("word")).otherwise(F.col("word")).alias("turned"), "n", "letters",
        F.col("edit.first").alias("first"), F.col("edit.last").alias("last"), backward.alias("backward"),
    )
    parts = parts.repartition("part").sortWithinPartitions("part", "turned")
    return parts.mapInArrow(_scan, "word string, n_near bigint, other string, other_n bigint")


def _stretch(first: Column, last: Column) -> Column:
    return F.struct(first.cast("int").alias("first"), last.cast("int").alias("last"))


def _keyed(dealt: DataFrame) -> DataFrame:
    """Adds ``part``: the letters before and after the stretch of the edit, ``first`` to ``last`` (exclusive)."""
    before = F.expr("substring(word, 1, edit.first)")
    after = F.expr("right(word, greatest(letters - edit.last, 0))")
    return dealt.withColumn("part", F.xxhash64("letters", "edit.first", before, after))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "part", SCANNED_TOGETHER):
        yield from _scan_parts(table)


def _scan_parts(table: pa.Table) -> Iterator[pa.RecordBatch]:
    columns = {name: table.column(name).to_numpy() for name in table.column_names}
    words = SortedWords(columns["part"], columns["turned"].tolist())
    n, backward = columns["n"], columns["backward"]
    counts = np.zeros(len(n), dtype=np.int64)
    bests = []
    for word, other in words.pairs():
        agree = words.agreement(word, other, backward[word])
        own = np.minimum(words.lengths[word], words.lengths[other]) == columns["letters"][word]
        kept = own & (agree >= columns["first"][word]) & (agree < columns["last"][word])
        word, other = word[kept], other[kept]
        counts += np.bincount(word, minlength=len(n))
        # Of each word's near words, only the most frequent can become its form.
        order = np.lexsort((-n[other], word))
        word, other = word[order], other[order]
        first = np.append(True, word[1:] != word[:-1])[: len(word)]
        most = n[other][first][np.cumsum(first) - 1] if len(word) else n[other]
        bests.append((word[n[other] == most], other[n[other] == most]))
    if bests:
        word, other = (np.concatenate(side) for side in zip(*bests, strict=True))
        _, firsts = np.unique(word, return_index=True)
        share = np.zeros(len(word), dtype=np.int64)
        share[firsts] = counts[word[firsts]]
        turned = columns["turned"]
        straight = lambda rows: [w[::-1] if b else w for w, b in zip(turned[rows].tolist(), backward[rows].tolist(), strict=True)]
        arrays = [pa.array(straight(word), pa.string()), pa.array(share), pa.array(straight(other), pa.string()), pa.array(n[other])]
        yield pa.record_batch(arrays, ["word", "n_near", "other", "other_n"])


class SortedWords:
    """Sorted lists of words, one after the other; ``parts`` says to which list a row belongs."""

    def __init__(self, parts: np.ndarray, words: list[str]):
        self.lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")
        width = int(self.lengths.max(initial=0)) + 2
        filled = np.arange(width) < self.lengths[:, None]
        self.codes = np.zeros((len(words), width), dtype=np.uint32)
        self.codes[filled] = letters
        # Letters that a row shares with the one before it; -1 where a list starts.
        same = np.cumprod((self.codes[1:] == self.codes[:-1]) & filled[1:], axis=1, dtype=np.int8).sum(axis=1, dtype=np.int64)
        self.lcp = np.append(-1, np.where(parts[1:] == parts[:-1], same, -1))[: len(words)]

    def agreement(self, a: np.ndarray, b: np.ndarray, backward: np.ndarray) -> np.ndarray:
        """How many letters the words share from their start, or from their end where turned."""
        shorter = np.minimum(self.lengths[a], self.lengths[b])
        agree, going = np.zeros(len(a), dtype=np.int64), np.ones(len(a), dtype=bool)
        for i in range(int(shorter.max(initial=0))):
            at_a = np.where(backward, self.lengths[a] - 1 - i, i)
            at_b = np.where(backward, self.lengths[b] - 1 - i, i)
            going &= (i < shorter) & (self.codes[a, at_a] == self.codes[b, at_b])
            agree += going
        return agree

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows of words one edit apart, each pair from both sides.

        Every word starts with the range of its whole list; blocks of words go one by one.
        """
        starts = np.flatnonzero(self.lcp < 0)
        ends = np.append(starts[1:], len(self.lcp))
        sizes = np.repeat(ends - starts, ends - starts)
        block = np.cumsum(np.minimum(sizes, 50)) // STATES_TOGETHER
        home = np.repeat(np.arange(len(starts)), ends - starts)
        for number in range(int(block[-1]) + 1 if len(block) else 0):
            word = np.flatnonzero(block == number)
            yield self._descend(word, starts[home[word]], ends[home[word]])

    def _descend(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All words of the range from ``low`` to ``high`` that are one edit from ``word``."""
        # The row's cells just before, on and just after the diagonal; 2 stands for 2 or more.
        cells = [np.full(len(word), cell, dtype=np.int8) for cell in (2, 0, 1)]
        found_words, found_others = [], []
        depth = 0
        while len(word):
            # A word that ends here comes first in its range.
            apart = self.lengths[word] - depth
            distance = np.choose(np.clip(apart + 1, 0, 2), cells)
            hit = (self.lengths[low] == depth) & (np.abs(apart) <= 1) & (distance == 1)
            found_words.append(word[hit])
            found_others.append(low[hit])
            # Ranges that share one more letter start where the LCP is no longer than this.
            starts = np.flatnonzero((self.lcp <= depth) & (self.lengths > depth))
            ends = np.append(np.flatnonzero(self.lcp <= depth), len(self.lcp))
            ends = ends[np.searchsorted(ends, starts, side="right")]
            first, last = np.searchsorted(starts, low), np.searchsorted(starts, high)
            counts = last - first
            parent = np.repeat(np.arange(len(word)), counts)
            child = np.arange(len(parent)) - np.repeat(np.cumsum(counts) - counts, counts) + first[parent]
            word, low, high = word[parent], starts[child], ends[child]
            letter = self.codes[low, depth]
            before, on, after = (cell[parent] for cell in cells)
            width = self.codes.shape[1] - 1
            differs = [letter != self.codes[word, min(max(depth + i, 0), width)] for i in (-1, 0, 1)]
            if depth == 0:
                differs[0][:] = True
            new_before = np.minimum(before + differs[0], on + 1)
            new_on = np.minimum(np.minimum(on + differs[1], after + 1), new_before + 1)
            new_after = np.minimum(after + differs[2], new_on + 1)
            # A word alone in its range needs no further look at itself.
            going = (np.minimum(np.minimum(new_before, new_on), new_after) <= 1) & ((high - low > 1) | (low != word))
            word, low, high = word[going], low[going], high[going]
            cells = [np.minimum(cell[going], 2).astype(np.int8) for cell in (new_before, new_on, new_after)]
            depth += 1
        return np.concatenate([*found_words, np.empty(0, np.int64)]).astype(np.int64), np.concatenate([*found_others, np.empty(0, np.int64)]).astype(np.int64)
