"""Readers for the study's inputs.

Raw exports arrive either as text files (one record per line) or as a line table with one
row per line (``line_id, file_name, line_no, value, ingested_at``). Both give a DataFrame
with a ``value`` column, which is all the cleaning needs. Parquet scans get column
pruning and filter pushdown from Catalyst, so readers never select columns eagerly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMPLAINT_LINES = "complaint_lines"
INSPECTION_LINES = "inspection_lines"
ZIP_AREAS = "zip_areas"

LINE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("value", T.StringType(), False),
        T.StructField("ingested_at", T.TimestampType(), False),
    ]
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder of files, in a ``value`` column."""
    return spark.read.text(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<folder>/<name>.parquet`` (file or folder)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_exports(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The line table ``<folder>/<name>.parquet`` or, without one, the text files in ``<folder>/<name>``.

    Text files give only ``value``, which is enough for cleaning, counts, analysis and the
    study report; reports that name single lines need a line table.
    """
    try:
        return read_table(spark, folder, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return read_lines(spark, f"{folder.rstrip('/')}/{name}")


@dataclass(frozen=True)
class StudyTables:
    """The three inputs of the study, read from one folder."""

    spark: SparkSession
    folder: str

    @property
    def complaint_lines(self) -> DataFrame:
        return read_exports(self.spark, self.folder, COMPLAINT_LINES)

    @property
    def inspection_lines(self) -> DataFrame:
        return read_exports(self.spark, self.folder, INSPECTION_LINES)

    @property
    def zip_areas(self) -> DataFrame:
        return read_table(self.spark, self.folder, ZIP_AREAS)
