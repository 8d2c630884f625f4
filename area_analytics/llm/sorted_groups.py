"""Whole groups out of a sorted stream of rows, many small ones at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows_together: int) -> Iterator[pa.Table]:
    """Tables of about ``rows_together`` rows that split no group of equal ``key`` (without nulls).

    Rows of one key have to lie side by side. A larger group comes as one table, with the
    rows of smaller ones around it.
    """
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= rows_together:
            table = pa.Table.from_batches(waiting)
            keys = table.column(key).to_numpy()
            last = int(np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[-1])
            if last:
                yield table.slice(0, last)
            waiting = table.slice(last).combine_chunks().to_batches()
            rows = sum(rest.num_rows for rest in waiting)
    if rows:
        yield pa.Table.from_batches(waiting)
