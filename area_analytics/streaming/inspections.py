"""Inspection cleaning as a stream: each new distinct enriched row is written once.

Both cleaning passes are row-wise up to their dedup, so the stream applies them per batch
and keeps one dedup state keyed by the nine enriched columns; an equal row arriving in a
later batch is dropped there. Copies within a batch are combined map-side first. Rejected
lines go to their own quarantine stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from area_analytics.plans.inspections import ENRICHED_COLUMNS, enrich, inspection_rejects, valid_inspection_lines
from area_analytics.streaming.combine import combine_copies


def enriched_rows(lines: DataFrame) -> DataFrame:
    """Streaming enriched inspection rows, each distinct row emitted once."""
    return combine_copies(enrich(valid_inspection_lines(lines))).dropDuplicates(ENRICHED_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Streaming quarantine: ``line_id, reason, value`` of lines failing pass 1."""
    return inspection_rejects(lines, with_value=True)
