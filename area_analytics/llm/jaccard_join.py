"""Near-duplicate documents by the exact Jaccard similarity of their word shingles.

Signatures come from a partition of all possible shingles. Similar sets have similar sizes
and differ in a bounded number of shingles, so of the partitions in which a set has
shingles, all but so many agree with those of a similar set. Sets of one band of sizes use
the same partitions. A set signs with the contents of just enough partitions, taken in an
order common to all sets (fuller ones first), that two similar sets share a signature.

Where many different sets share a signature, subsets of two and more partitions take its
place: similar sets share such a subset too, sets with a passage in common hardly ever do.
Pairs that meet are told apart by small sketches first, and the others compared shingle by
shingle.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from area_analytics.operators.components import connected_components
from area_analytics.llm.sorted_groups import whole_groups
from area_analytics.llm.words import text_blocks
from area_analytics.workspace import stored

#: Partitions in the largest subsets that are signed.
LARGEST_SUBSET = 3
#: Sets under one signature beyond which larger subsets take its place.
DENSE_SIGNATURE = 2_000
#: Sets and pairs looked at together, and bytes of sketches compared at once.
ROWS_TOGETHER, PAIRS_TOGETHER, BYTES_TOGETHER = 50_000, 500_000, 1 << 25
#: Bits of the widest sketch; larger sets are told apart less well before the comparison.
WIDEST_SKETCH = 4096
#: Rows, of 64 bits each, in the largest filter that picks texts before they are shuffled.
FILTER_ROWS = 1 << 18
#: Texts whose shingles the comparison keeps at hand.
TEXTS_AT_HAND = 64
_BAND_GROWTH = 1.6
_MIX = np.uint64(0x9E3779B97F4A7C15)


def similar_documents(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``documents``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are not read. A document's
    set holds its distinct runs of ``shingle_words`` words, or all its words as one if it
    has fewer; words are runs of characters other than ASCII white space, A-Z lower-cased.
    Documents are linked if their sets' intersection is at least ``percent`` of the union,
    and ``component_id`` is the smallest ``doc_id`` that links can reach. Documents without
    words (null texts included) have an empty set and are linked with nothing. A null
    ``doc_id`` never names a group of others. Equal sets meet once, however many they are.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent has to lie between 50 and 100")
    bands = SizeBands(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _signed(batch, shingle_words, bands)

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = texts.select("doc_id", F.xxhash64("text").alias("text_id"), "text").mapInArrow(
        sign, "doc_id bigint, text_id bigint, node bigint, n_shingles bigint, sketch binary, signatures array<bigint>, further array<array<bigint>>"
    )
    signed = stored(signed)
    some = signed.where("n_shingles > 0").groupBy("node")
    first = stored(some.agg(F.min("doc_id").alias("first_id"), F.min("text_id").alias("text_id"), F.first("n_shingles").alias("size")))
    links = similar_sets(signed.where("sketch IS NOT NULL").withColumnRenamed("n_shingles", "size"), first, texts, shingle_words, percent)
    member = stored(connected_components(links))
    groups = first.join(member, "node").groupBy("component").agg(F.min("first_id").alias("group_id"))
    moved = member.join(groups, "component").select("node", "group_id")
    names = first.join(moved, "node", "left").select("node", F.coalesce("group_id", "first_id").alias("component_id"))
    named = signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node")).join(stored(names), "node", "left")
    return named.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_sets(sets: DataFrame, first: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect all similar sets, of ``sets`` with their signatures.

    Each set is compared with the smallest one under each signature. Sets that this leaves
    apart are compared with their nearest ones, by sketches, twice. Only then do all sets
    meet that share a signature and still aren't connected. So a large group of copies is
    joined by about as many comparisons as it has members.
    """
    links = None
    signed, subsets = sets.select(F.explode("signatures").alias("signature"), "node"), None
    for level in range(1, LARGEST_SUBSET + 1):
        # A window shuffles the signatures, by far the most rows here, only once.
        same = Window.partitionBy("signature")
        met = signed.withColumns({"pivot": F.min("node").over(same), "last": F.max("node").over(same)})
        met = stored(met.where("pivot != last").select("signature", "node", "pivot").distinct())
        sketches = sets.select("node", "size", "sketch").join(met.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"])
        sketches = stored(sketches)
        pairs = met.where("node != pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b"))
        found = _compared(_plausible(pairs, sketches, percent), first, texts, shingle_words, percent)
        links = found if links is None else links.unionByName(found)
        met, crowded = met.drop("pivot"), None
        for nearest in (True, True, False):
            groups = connected_components(links)
            # These connect the same sets, and leave less to do when more links are added.
            links = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
            apart = met.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
            mixed = apart.groupBy("signature").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("sets"))
            # Two sets alone under a signature have been compared already.
            apart = stored(apart.join(mixed.where("least != most AND sets > 2").select("signature", "sets"), "signature"))
            if apart.isEmpty():
                return links
            met = apart.drop("component", "sets")
            crowded = F.col("sets") > (DENSE_SIGNATURE if level < LARGEST_SUBSET else float("inf"))
            near = apart.where(~crowded).select("signature", "node", "component").join(sketches, "node")
            near = near.repartition("signature").sortWithinPartitions("signature")
            near = near.mapInArrow(_meetings(percent, nearest), "a bigint, b bigint")
            links = stored(links.unionByName(_compared(near, first, texts, shingle_words, percent)))
        crowded = apart.where(crowded)
        if crowded.isEmpty():
            break
        more = sets.select("node", F.concat("signatures", F.col("further")[level - 1]).alias("more")).dropDuplicates(["node"])
        # Subsets are built in ascending order, so that each is built once.
        crowded = crowded.withColumn("used", F.array("signature")) if subsets is None else crowded.join(subsets, "signature")
        later = F.expr("filter(more, x -> x > element_at(used, -1))")
        longer = crowded.join(more, "node").select("node", "used", F.explode(later).alias("next"))
        longer = longer.select("node", F.concat("used", F.array("next")).alias("used"))
        signed = stored(longer.select(F.xxhash64("used").alias("signature"), "node", "used"))
        signed, subsets = signed.drop("used"), signed.select("signature", "used").dropDuplicates(["signature"])
    return links


def _alike(a: Column, b: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar at all."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _plausible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose sizes and sketches allow similarity."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.arange(batch.num_rows)
            both = Sketches(batch.column("sketch_a").to_pylist() + batch.column("sketch_b").to_pylist())
            differ = both.differences(rows, rows + batch.num_rows)
            kept = (100 + percent) * differ <= (100 - percent) * batch.column("sizes").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array(kept))

    sizes = sketches.select("node", "size")
    pairs = pairs.distinct().join(sizes.toDF("a", "size_a"), "a").join(sizes.toDF("b", "size_b"), "b")
    pairs = stored(pairs.where(_alike(F.col("size_a"), F.col("size_b"), percent)).select("a", "b", F.expr("size_a + size_b").alias("sizes")))
    known = sketches.select("node", "sketch")
    both = pairs.join(known.toDF("a", "sketch_a"), "a").join(known.toDF("b", "sketch_b"), "b")
    return both.mapInArrow(keep, "a bigint, b bigint")


def _meetings(percent: int, nearest: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds pairs under one signature that aren't connected yet and whose sketches allow
    similarity: all of them, or for each set only the one with the nearest sketch."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "signature", ROWS_TOGETHER):
            signature, node, size, component = (table.column(name).to_numpy() for name in ("signature", "node", "size", "component"))
            starts = np.flatnonzero(np.append(True, signature[1:] != signature[:-1]))
            held = np.diff(np.append(starts, len(signature)))
            others = np.repeat(starts + held, held) - np.arange(len(signature)) - 1
            sketches = Sketches(table.column("sketch").to_pylist())
            block = np.cumsum(others) // PAIRS_TOGETHER
            for number in np.unique(block):
                rows = np.flatnonzero(block == number)
                a = np.repeat(rows, others[rows])
                b = np.arange(len(a)) - np.repeat(np.cumsum(others[rows]) - others[rows], others[rows]) + a + 1
                kept = (component[a] != component[b]) & (100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b]))
                a, b = a[kept], b[kept]
                differ = sketches.differences(a, b)
                kept = (100 + percent) * differ <= (100 - percent) * (size[a] + size[b])
                a, b, differ = node[a[kept]], node[b[kept]], differ[kept]
                if nearest:
                    a, b = np.concatenate([a, b]), np.concatenate([b, a])
                    order = np.lexsort((b, np.concatenate([differ, differ]), a))
                    a, b = a[order], b[order]
                    firsts = np.flatnonzero(np.append(True, a[1:] != a[:-1])[: len(a)])
                    a, b = a[firsts], b[firsts]
                pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
                yield pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return meet


class Sketches:
    """Which of ``2**i`` classes hold an odd number of a set's shingles, one bit for each.

    Each shingle in which two sets differ changes one bit, so sets differ in at least as many
    shingles as their sketches in bits. Half of a sketch laid over the other half is the
    sketch with half as many classes, so sketches of different widths can be compared.
    """

    def __init__(self, sketches: list[bytes]):
        self.widths = np.fromiter(map(len, sketches), dtype=np.int64, count=len(sketches))
        self.tables = {}
        for width in np.unique(self.widths).tolist():
            table = np.zeros((len(sketches), width // 8), dtype=np.uint64)
            own = self.widths == width
            table[own] = np.frombuffer(b"".join(s for s in sketches if len(s) == width), dtype=np.uint64).reshape(-1, width // 8)
            # Sets of similar size have the same width or twice that.
            twice = [s for s in sketches if len(s) == 2 * width]
            if twice:
                halves = np.frombuffer(b"".join(twice), dtype=np.uint64).reshape(len(twice), 2, width // 8)
                table[self.widths == 2 * width] = halves[:, 0] ^ halves[:, 1]
            self.tables[width] = table

    def differences(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Bits in which the sketches differ, for each pair of rows whose widths are comparable."""
        found = np.zeros(len(a), dtype=np.int64)
        narrow = np.minimum(self.widths[a], self.widths[b])
        for width, table in self.tables.items():
            pairs = np.flatnonzero(narrow == width)
            for start in range(0, len(pairs), BYTES_TOGETHER // width):
                own = pairs[start : start + BYTES_TOGETHER // width]
                found[own] = np.bitwise_count(table[a[own]] ^ table[b[own]]).sum(axis=1, dtype=np.int64)
        return found

    @staticmethod
    def of(shingles: np.ndarray) -> bytes:
        width = min(max(64, 1 << (2 * len(shingles) - 1).bit_length()), WIDEST_SKETCH)
        odd = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
        return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _compared(pairs: DataFrame, first: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose sets are similar, compared shingle by shingle."""
    pairs = stored(pairs.distinct())
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = stored(first.join(wanted, "node", "left_semi").select("node", "text_id"))
    found = stored(_few_texts(texts, wanted).join(wanted, "text_id").select("node", "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = lru_cache(TEXTS_AT_HAND)(lambda text: distinct_shingles(text, shingle_words))
        for batch in batches:
            a, b = batch.column("text_a"), batch.column("text_b")
            similar = []
            for i in range(batch.num_rows):
                one, other = hashes(a[i].as_py()), hashes(b[i].as_py())
                common = len(np.intersect1d(one, other, assume_unique=True))
                similar.append(100 * common >= percent * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    left = found.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = found.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b")
    return stored(both.mapInArrow(compare, "a bigint, b bigint"))


def _few_texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``text_id, text`` once for each ``text_id`` of ``wanted``, and for few others.

    Texts are large, so they are picked where they are read: by one bit for each wanted
    text, in a table of ``FILTER_ROWS`` rows at most, which is small enough for every task.
    """
    row, bit = F.col("text_id").bitwiseAND(F.lit(FILTER_ROWS - 1)), F.expr("shiftleft(1L, cast(shiftrightunsigned(text_id, 58) AS int))")
    bits = wanted.groupBy(row.alias("row")).agg(F.bit_or(bit).alias("bits"))
    texts = texts.select("text", F.xxhash64("text").alias("text_id")).withColumn("row", row)
    picked = texts.join(F.broadcast(bits), "row").where(F.col("bits").bitwiseAND(bit) != 0)
    return picked.select("text_id", "text").dropDuplicates(["text_id"])


def distinct_shingles(text: str | None, shingle_words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``shingle_words`` words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    return np.unique(_runs(hashes, shingle_words))


def _runs(words: np.ndarray, shingle_words: int) -> np.ndarray:
    """A hash of each run of words, or of all of them if there are fewer."""
    if not len(words):
        return words
    length = min(len(words), shingle_words)
    runs = np.full(len(words) - length + 1, length, dtype=np.uint64)
    for i in range(length):
        runs = _mixed(runs * _MIX + words[i : len(words) - length + 1 + i])
    return runs


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class SizeBands:
    """Bands of set sizes, and how many partitions the sets of each band use.

    A set signs in its own band, and in the next one if a similar set may lie there.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.starts = [1]

    def largest_alike(self, size: int) -> int:
        """The size of the largest set that can be similar to one of this size."""
        return 100 * size // self.percent

    def differences(self, size: int) -> int:
        """Shingles in which a set of this size and a similar one can differ, together."""
        return (100 - self.percent) * (size + self.largest_alike(size)) // (100 + self.percent)

    def of(self, size: int) -> list[int]:
        largest = self.largest_alike(size)
        while self.starts[-1] <= largest:
            self._extend()
        own = bisect_right(self.starts, size) - 1
        return [own, own + 1] if largest >= self.starts[own + 1] else [own]

    def _extend(self) -> None:
        self.starts.append(max(self.starts[-1] + 1, int(self.starts[-1] * _BAND_GROWTH)))

    def partitions(self, band: int) -> int:
        """Enough for every set of the band to have shingles in more of them than can differ."""
        while len(self.starts) <= band + 1:
            self._extend()
        differ = self.differences(self.starts[band + 1] - 1)
        return differ + differ // 4 + 6 if differ else 1


def signatures(shingles: np.ndarray, bands: SizeBands) -> tuple[np.ndarray, list[np.ndarray]]:
    """The set's signatures, and those to add for subsets of 2, 3, ... partitions.

    If two similar sets differ in ``d`` shingles at most, all but ``d`` of the partitions
    that either has shingles in agree. So they share a signature among the first ``d + 1``
    of each, in any order common to all sets, two among the first ``d + 2``, and so on. A
    set with shingles in too few partitions for that also signs as one of these.
    """
    first, further = [], [[] for _ in range(LARGEST_SUBSET - 1)]
    needed = bands.differences(len(shingles)) + 1
    for band in bands.of(len(shingles)):
        partition = (shingles >> np.uint64(20)) % np.uint64(bands.partitions(band))
        order = np.argsort(partition, kind="stable")
        ordered = partition[order]
        starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        held = np.diff(np.append(starts, len(ordered)))
        contents = np.add.reduceat(_mixed(shingles[order]), starts)
        contents = _mixed(contents * _MIX + ordered[starts] * np.uint64(1 << 20) + np.uint64(band + 1))
        contents = contents[np.lexsort((contents, -held))]
        few = [_mixed(np.array([band * 16 + i + 1], dtype=np.uint64)) for i in range(LARGEST_SUBSET)]
        first += [contents[:needed], *([few[0]] if len(contents) < needed else [])]
        for i, more in enumerate(further, 1):
            more += [contents[needed : needed + i], *([few[i]] if len(contents) < needed + i else [])]
    return np.concatenate(first), [np.concatenate(more) for more in further]


def _signed(batch: pa.RecordBatch, shingle_words: int, bands: SizeBands) -> pa.RecordBatch:
    """Signs the sets of a batch; of equal sets, only the first signs and has a sketch."""
    none = np.empty(0, dtype=np.uint64)
    nodes, sizes, sketches, firsts, furthers = [], [], [], [], []
    met = {0}
    for _, block in text_blocks(batch.column("text")):
        for text in block:
            shingles = distinct_shingles(text, shingle_words)
            node = int(_mixed(np.add.reduce(_mixed(shingles), keepdims=True)).view(np.int64)[0]) if len(shingles) else 0
            signs = node not in met
            met.add(node)
            first, further = signatures(shingles, bands) if signs else (none, [none] * (LARGEST_SUBSET - 1))
            nodes.append(node)
            sizes.append(len(shingles))
            sketches.append(Sketches.of(shingles) if signs else None)
            firsts.append(first)
            furthers += further
    outer = pa.array(np.arange(len(sizes) + 1) * (LARGEST_SUBSET - 1), pa.int32())
    columns = [batch.column("doc_id"), batch.column("text_id"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary())]
    columns += [_lists(firsts), pa.ListArray.from_arrays(outer, _lists(furthers))]
    return pa.record_batch(columns, ["doc_id", "text_id", "node", "n_shingles", "sketch", "signatures", "further"])


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64))
