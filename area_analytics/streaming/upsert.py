"""Keyed complaint table merged export file by export file, resumable.

A stream parses export lines as their files land and appends the typed rows with Spark's
own file sink, which writes each of them once however often it is stopped. The current
version of a complaint key is its latest line (by ingest time, then file name, then line
number), taken when the table is read. That rule is a maximum, so the order in which files
are merged doesn't matter, and merging a file twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from area_analytics.plans.ingest import KEYED_COLUMNS, KEYED_SCHEMA, latest_per_key, parse_complaint_exports
from area_analytics.streaming.runner import start_append


def start_merge(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start merging a stream of export lines into the complaint versions at ``table``."""
    rows = parse_complaint_exports(lines).filter("ok AND unique_key IS NOT NULL").select(*KEYED_COLUMNS)
    return start_append(rows, table, checkpoint, available_now)


def current_complaints(spark: SparkSession, table: str) -> DataFrame:
    """One current row per complaint key; none if no export has been merged yet."""
    return latest_per_key(spark.read.schema(KEYED_SCHEMA).parquet(table))
