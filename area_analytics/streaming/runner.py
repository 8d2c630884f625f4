"""Running the study's streams: line-table sources, result tables, restartable runs.

A stream reads export-line tables as files arrive (Parquet, one or more files per micro
batch). Results that are small per key (per ZIP, per month) are kept in Spark's state
store and published after every batch as a new complete version, which readers see only
once it is fully written; row outputs are appended by the file sink, whose commit log
makes them exactly-once. Every query has its own checkpoint,
so stopping and starting again resumes after the last committed batch without losing or
repeating a file.

State keyed by every distinct record (the dedup of complaint tuples) grows with the data;
on a cluster, configure the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) before the first run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from area_analytics.sources.tables import LINE_TABLE_SCHEMA


def line_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Export lines as a stream from the Parquet files of a line table.

    ``path`` is a folder of Parquet files that grows as exports land, or a single
    Parquet file, which is then streamed from its folder with a file-name filter.
    """
    reader = spark.readStream.schema(LINE_TABLE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(parent or "/")
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def version_folder(path: str, batch_id: int) -> str:
    """Folder of the version written by micro batch ``batch_id`` under ``path``."""
    return f"{path.rstrip('/')}/b{batch_id:012d}"


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the complete version folders under ``path`` (with a success marker)."""
    root, fs = _fs(spark, path)
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("b") and name[1:].isdigit():
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                ids.append(int(name[1:]))
    return sorted(ids)


def replace_table(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer publishing each complete result as a new version under ``path``.

    A version becomes visible to :func:`read_current` only once its write committed, so
    readers never see a half-written table. Replaying a batch after a restart rewrites
    its own version with the same result.

    The newest two versions stay, so that a reader can finish with the one it opened; older
    ones that this writer made are removed. Versions of earlier runs are left alone.
    """
    made: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = version_folder(path, batch_id)
        hpath, fs = _fs(batch.sparkSession, folder)
        new = not fs.exists(hpath)
        batch.write.mode("overwrite").parquet(folder)
        if new:
            made.append(folder)
        while len(made) > 2:
            fs.delete(_fs(batch.sparkSession, made.pop(0))[0], True)

    return write


def read_current(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The newest complete version of a table kept by :func:`start_complete`.

    Before the first batch there is none: an empty table of ``schema`` if given, else None.
    """
    versions = committed_versions(spark, path)
    if versions:
        return spark.read.parquet(version_folder(path, versions[-1]))
    return None if schema is None else spark.createDataFrame([], schema)


def start_complete(result: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain ``result`` (a streaming aggregate) as versioned tables under ``path``."""
    writer = result.writeStream.outputMode("complete").foreachBatch(replace_table(path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_append(rows: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append new rows of ``rows`` to Parquet files at ``path`` (exactly-once file sink)."""
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run(*queries: StreamingQuery) -> None:
    """Wait until every query has consumed all available input, then stop it."""
    for q in queries:
        q.awaitTermination()
        q.stop()
