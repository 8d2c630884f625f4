"""Written extracts of the clean tables, read back with declared schemas.

These are the hand-off formats of the cleaning: a headed CSV folder of clean complaints
(one file per partition, header in each) and a folder of sorted, headerless CSV files of
the enriched inspections. Reading them back checks that the written form carries the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from area_analytics.functions.typing import strip_space
from area_analytics.plans.complaints import CLEAN_COMPLAINT_HEADER
from area_analytics.plans.inspections import ENRICHED_COLUMNS
from area_analytics.sources.csv import read_csv
from area_analytics.sources.sinks import write_csv

CLEAN_COMPLAINT_COLUMNS = ["created", "zip", "borough", "latitude", "longitude", "copies"]
CLEAN_COMPLAINT_CSV_SCHEMA = T.StructType(
    [T.StructField(h, T.StringType()) for h in CLEAN_COMPLAINT_HEADER[:-1]]
    + [T.StructField(CLEAN_COMPLAINT_HEADER[-1], T.LongType())]
)
ENRICHED_CSV_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ENRICHED_COLUMNS[:-1]] + [T.StructField("high_score", T.IntegerType())]
)


def write_clean_complaints_csv(clean: DataFrame, path: str) -> None:
    """Headed CSV folder: ``Created Date,Incident Zip,Borough,Latitude,Longitude,Copies``."""
    write_csv(clean.select(*CLEAN_COMPLAINT_COLUMNS), path, header=CLEAN_COMPLAINT_HEADER)


def read_clean_complaints_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the folder back: text fields trimmed, empty text as null, ``copies`` bigint."""
    raw = read_csv(spark, path, CLEAN_COMPLAINT_CSV_SCHEMA, header=True, trim=True)
    text = [F.nullif(strip_space(F.col(h)), F.lit("")).alias(c) for h, c in zip(CLEAN_COMPLAINT_HEADER[:-1], CLEAN_COMPLAINT_COLUMNS)]
    return raw.select(*text, F.col(CLEAN_COMPLAINT_HEADER[-1]).alias("copies"))


def write_enriched_csv(enriched: DataFrame, path: str) -> None:
    """Headerless CSV part files, rows sorted ascending by all nine columns through all parts."""
    write_csv(enriched.select(*ENRICHED_COLUMNS), path, sort_by=ENRICHED_COLUMNS)


def read_enriched_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back with the nine-column schema; empty text reads as null."""
    return read_csv(spark, path, ENRICHED_CSV_SCHEMA, header=False)
