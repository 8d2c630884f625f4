"""Map-side combine of repeated records before a streaming dedup.

A streaming dedup sends every copy of a record to the state partition of that record,
and, unlike an aggregation, has no partial step before the shuffle. If one record is
repeated on a large share of a micro batch's lines, one task would receive all those
copies. Dropping copies inside each Arrow batch of each partition first, with Arrow's
own hash grouping, leaves at most one copy per chunk to travel; the stateful dedup after
it still decides which records are new. No rows are dropped that the dedup would keep.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def _distinct_batches(columns: list[str]):
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            table = pa.Table.from_batches([batch]).group_by(columns, use_threads=False).aggregate([])
            yield from table.select(columns).to_batches()

    return distinct


def combine_copies(df: DataFrame) -> DataFrame:
    """``df`` with repeated rows dropped within each chunk of each partition (no shuffle)."""
    return df.mapInArrow(_distinct_batches(df.columns), df.schema)
