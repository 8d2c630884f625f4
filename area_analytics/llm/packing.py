"""Packing documents into training sequences of a fixed length, with as few as possible."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from area_analytics.llm.bin_completion import pack_counts
from area_analytics.llm.tokenize import TextEncoder
from area_analytics.workspace import checkpointed

#: Pieces of one length that are numbered in one task, about.
NUMBERED_TOGETHER = 20_000
#: Pieces that a task hands over at once.
PIECES_TOGETHER = 2_000


def token_pieces(documents: DataFrame, encoder: TextEncoder, end_id: int, capacity: int) -> DataFrame:
    """Each document's ids in pieces: ``doc_id, piece, start, length, ids``.

    ``end_id`` follows each text; a null text is empty. Only documents longer than
    ``capacity`` are cut, into pieces of that length and a last one that may be shorter.
    ``ids`` holds little-endian unsigned 32-bit numbers, ``start`` counts the document's
    ids before the piece.
    """
    encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.value.encode(batch.column("text"), end_id), strict=True):
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((doc_id, piece, start, len(part), part.astype("<u4").tobytes()))
                if len(rows) >= PIECES_TOGETHER:
                    yield _batch(rows)
                    rows = []
            yield _batch(rows)

    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
    columns = zip(*rows, strict=True) if rows else [()] * len(types)
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, types.values(), strict=True)], names=list(types))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their places in sequences of ``capacity``.

    ``length`` of each row must lie between 1 and ``capacity``; all other columns pass
    through. Pieces of a sequence follow each other without a gap from 0. One table of
    counts by length is solved on the driver, whatever the number of pieces; each piece
    then finds its place by its number among those of its length. Pieces of a frequent
    length are numbered in many tasks.
    """
    pieces = checkpointed(pieces)
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = _places(counts, capacity)
    spark = pieces.sparkSession
    # One row for each length, so its size has a bound.
    places = F.broadcast(spark.createDataFrame(places, "length bigint, slots array<struct<rank:bigint,sequence:bigint,offset:bigint>>"))
    parts = -(-max(counts.values(), default=1) // NUMBERED_TOGETHER)
    keys = [name for name in pieces.columns if name != "length"]
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64(*keys), F.lit(parts)))
    sizes = dealt.groupBy("length", "_part").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("_part")) - F.col("count")
    sizes = checkpointed(sizes.select("length", "_part", before.alias("_before")))
    order = Window.partitionBy("length", "_part").orderBy(*keys[:2])
    numbered = dealt.withColumn("_number", F.row_number().over(order)).join(sizes, ["length", "_part"])
    numbered = numbered.join(places, "length").withColumn("_rank", F.col("_before") + F.col("_number") - 1)
    slot = F.expr("element_at(filter(slots, s -> s.rank <= _rank), -1)")
    placed = numbered.withColumn("_slot", slot)
    sequence = F.expr("_slot.sequence + _rank - _slot.rank").alias("sequence_id")
    return placed.select(*pieces.columns, sequence, F.col("_slot.offset").alias("offset"))


def _places(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """For each length, from which number on its items go to which sequence and offset."""
    slots: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    given: dict[int, int] = defaultdict(int)
    sequence = 0
    for filling, times in pack_counts(counts, capacity):
        for offset, length in zip(np.cumsum((0, *filling)).tolist(), filling, strict=False):
            slots[length].append((given[length], sequence, offset))
            given[length] += times
        sequence += times
    return list(slots.items())
