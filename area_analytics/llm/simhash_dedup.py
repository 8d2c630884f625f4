"""Near-duplicate documents by SimHash, found with a pigeonring filter.

A fingerprint is cut into one segment more than the bits in which linked fingerprints may
differ, laid out as a ring. If two fingerprints differ in at most ``d`` bits, then from
some segment on, the first segment differs in no bit, the first two together in at most
one, the first three in at most two, and so on round the ring. The first two conditions
are the key of an equi-join (one segment as it is, the next with at most one bit flipped);
the others drop candidates before the chain closes with the full distance.
"""

from __future__ import annotations

from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from area_analytics.operators.components import connected_components
from area_analytics.llm.fingerprints import FINGERPRINT_BITS, simhash
from area_analytics.workspace import checkpointed

#: Fingerprints of one key beyond which they are linked through shared neighbours.
DENSE_KEY = 1000


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4, dense_key: int = DENSE_KEY
) -> DataFrame:
    """Each document's fingerprint and group: ``doc_id, fingerprint, component_id``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are not read. One row comes
    back for each row given. Documents whose fingerprints differ in at most
    ``max_distance`` bits are linked, and ``component_id`` is the smallest ``doc_id`` that
    links can reach. Texts without words, null texts included, have fingerprint 0 and are
    linked like any other; a null ``doc_id`` never names a group of others. Copies meet
    once, as one fingerprint, however many they are.
    """

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(simhash(texts, shingle_words))

    marked = checkpointed(documents.select("doc_id", fingerprint(F.col("text").cast("string")).alias("fp")))
    first = checkpointed(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    member = connected_components(near_fingerprints(first.select("fp"), max_distance, dense_key))
    member = checkpointed(member.select(F.col("node").alias("fp"), "component"))
    groups = first.join(member, "fp").groupBy("component").agg(F.min("first_id").alias("group_id"))
    moved = member.join(groups, "component").select("fp", "group_id")
    names = checkpointed(first.join(moved, "fp", "left").select("fp", F.coalesce("group_id", "first_id").alias("component_id")))
    return marked.join(names, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_fingerprints(fingerprints: DataFrame, max_distance: int, dense_key: int = DENSE_KEY) -> DataFrame:
    """Links ``a, b`` that connect all of the distinct ``fp`` within ``max_distance`` bits.

    Each pair found is a row, except under keys with over ``dense_key`` fingerprints: there,
    the number of rows follows the number of members instead of its square, and a chain
    of links joins what a link would.
    """
    if max_distance < 1:
        return fingerprints.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    ring = _segments(max_distance + 1)
    plain = fingerprints.select("fp", F.explode(F.array(*[_key(i, ring, F.col("fp")) for i in range(len(ring))])).alias("k"))
    plain = plain.select("fp", "k.*")
    near = fingerprints.select("fp", F.explode(F.flatten(F.array(*[_near_keys(i, ring) for i in range(len(ring))]))).alias("k"))
    near = near.select(F.col("fp").alias("other"), "k.*")
    dense = plain.groupBy("segment", "key").count().where(F.col("count") > dense_key).select("segment", "key")
    dense = checkpointed(dense)
    if dense.isEmpty():
        return _pairs(plain, near, ring, max_distance)
    sparse = _pairs(plain.join(dense, ["segment", "key"], "left_anti"), near, ring, max_distance)
    crowded = near.join(dense, ["segment", "key"], "left_semi").select("segment", F.col("other").alias("fp")).distinct()
    return sparse.unionByName(_through_neighbours(crowded, ring, max_distance))


def _segments(count: int) -> list[tuple[int, int]]:
    """Start and width of ``count`` segments of almost equal width."""
    cuts = [FINGERPRINT_BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def _turned(value: Column, start: int) -> Column:
    """``value`` rotated so that its bit ``start`` comes lowest."""
    if not start:
        return value
    return F.shiftrightunsigned(value, start).bitwiseOR(F.shiftleft(value, FINGERPRINT_BITS - start))


def _mask(bits: int) -> Column:
    return F.lit(-1 if bits >= FINGERPRINT_BITS else (1 << bits) - 1).cast("bigint")


def _key(i: int, ring: list[tuple[int, int]], value: Column) -> Column:
    width = ring[i][1] + ring[(i + 1) % len(ring)][1]
    return F.struct(F.lit(i).alias("segment"), _turned(value, ring[i][0]).bitwiseAND(_mask(width)).alias("key"))


def _near_keys(i: int, ring: list[tuple[int, int]]) -> Column:
    """The key of segment ``i``, and the same with each one bit of the next segment flipped."""
    first, second = ring[i][1], ring[(i + 1) % len(ring)][1]
    flips = F.array(*[F.lit(x).cast("bigint") for x in [0, *(1 << (first + b) for b in range(second))]])
    base = _key(i, ring, F.col("fp"))
    return F.transform(flips, lambda flip: F.struct(F.lit(i).alias("segment"), base["key"].bitwiseXOR(flip).alias("key")))


def _pairs(plain: DataFrame, near: DataFrame, ring: list[tuple[int, int]], max_distance: int) -> DataFrame:
    """Pairs under one key whose chain of segments keeps to its budget all round the ring."""
    differ = F.col("fp").bitwiseXOR(F.col("other"))
    chains = F.lit(False)
    for i, (start, width) in enumerate(ring):
        kept = F.col("segment") == i
        for length in range(2, len(ring) + 1):
            width += ring[(i + length - 1) % len(ring)][1]
            kept &= F.bit_count(_turned(differ, start).bitwiseAND(_mask(width))) <= min(length - 1, max_distance)
        chains |= kept
    found = plain.join(near, ["segment", "key"]).where((F.col("fp") < F.col("other")) & chains)
    return found.select(F.col("fp").alias("a"), F.col("other").alias("b"))


def _through_neighbours(crowded: DataFrame, ring: list[tuple[int, int]], max_distance: int) -> DataFrame:
    """Links among fingerprints that agree in a segment, without forming their pairs.

    Two numbers differ in at most ``d`` bits exactly if some number is within ``d // 2``
    bits of one and ``d - d // 2`` of the other. So each fingerprint names all numbers at
    those distances, and whoever names the same number from both sides is linked to the
    smallest that names it from the nearer side.
    """
    closer, farther = max_distance // 2, max_distance - max_distance // 2
    flips = [
        (i, sum(1 << bit for bit in bits) - (1 << FINGERPRINT_BITS if FINGERPRINT_BITS - 1 in bits else 0), steps)
        for i, (start, width) in enumerate(ring)
        for steps in range(farther + 1)
        for bits in combinations([b for b in range(FINGERPRINT_BITS) if not start <= b < start + width], steps)
    ]
    # As many rows as there are ways to flip so few bits, whatever the input.
    masks = F.broadcast(crowded.sparkSession.createDataFrame(flips, "segment int, flip bigint, steps int"))
    named = crowded.join(masks, "segment").withColumn("middle", F.col("fp").bitwiseXOR(F.col("flip")))
    # Distinct fingerprints this close to one number are few, so no window is large.
    around = Window.partitionBy("segment", "middle")
    tied = named.withColumn("low", F.min(F.when(F.col("steps") <= closer, F.col("fp"))).over(around))
    return tied.where("low != fp").select(F.col("fp").alias("a"), F.col("low").alias("b")).distinct()
