"""Reports that are handed on as files: each is written once and returned as written.

Every function takes a Spark session and the input folder, writes its report in the
hand-off format to a fresh folder in the shared checkpoint folder, and reads that folder
back with the report's own types. The rows equal those of the report of the same name in
:mod:`area_analytics.study`, which writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from area_analytics import jobs, study
from area_analytics.plans import roundtrip
from area_analytics.plans.inspections import ENRICHED_COLUMNS
from area_analytics.sources import sinks
from area_analytics.sources.csv import read_csv
from area_analytics.workspace import fresh_folder


def _read_delimited(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Comma-joined text as string columns; an empty field is an empty text."""
    fields = F.split("value", ",", -1)
    lines = spark.read.text(path, lineSep="\n")
    return lines.select(*[fields[i].alias(name) for i, name in enumerate(columns)])


def _written_counts(spark: SparkSession, counts: DataFrame, name: str) -> DataFrame:
    """Writes ``key<TAB>count`` lines and reads them back; the key may hold tabs itself."""
    key, count = counts.columns
    path = fresh_folder(spark, name)
    sinks.write_counts(counts, [key], count, path)
    n = F.substring_index("value", "\t", -1)
    text = F.substring(F.col("value"), F.lit(1), F.length("value") - F.length(n) - 1)
    return spark.read.text(path, lineSep="\n").select(text.alias(key), n.cast("bigint").alias(count))


def clean_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct complaint tuples with their copies, as a headed CSV folder."""
    path = fresh_folder(spark, "clean-complaints")
    jobs.clean_complaints_job(spark, folder, path)
    raw = read_csv(spark, path, roundtrip.CLEAN_COMPLAINT_CSV_SCHEMA, header=True).toDF(*roundtrip.CLEAN_COMPLAINT_COLUMNS)
    return raw.select(*[F.coalesce(name, F.lit("")).alias(name) for name in raw.columns[:-1]], "copies")


def count_complaint_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw complaint records under their label, as one line of text."""
    return _written_counts(spark, study.count_complaint_records(spark, folder), "complaint-records")


def complaint_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Dropped complaint lines with the reason; the written table also holds their text."""
    path = fresh_folder(spark, "complaint-rejects")
    jobs.complaint_rejects_job(spark, folder, path)
    return spark.read.parquet(path).drop("value")


def clean_inspections(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid inspection rows, as headerless comma-joined text."""
    path = fresh_folder(spark, "clean-inspections")
    jobs.clean_inspections_job(spark, folder, path)
    return _read_delimited(spark, path, ENRICHED_COLUMNS[:-1])


def enrich_inspections(spark: SparkSession, folder: str) -> DataFrame:
    """Inspection rows with normalised grade and high-score flag, as comma-joined text."""
    path = fresh_folder(spark, "enriched-inspections")
    jobs.enrich_inspections_job(spark, folder, path)
    rows = _read_delimited(spark, path, ENRICHED_COLUMNS)
    return rows.withColumn("high_score", F.nullif("high_score", F.lit("")).cast("int"))


def inspection_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Inspection lines that fail the first pass; the written table also holds their text."""
    path = fresh_folder(spark, "inspection-rejects")
    jobs.inspection_rejects_job(spark, folder, path)
    return spark.read.parquet(path).drop("value")


def inspection_borough_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched inspection rows per borough, as tab-separated text."""
    return _written_counts(spark, study.inspection_borough_counts(spark, folder), "borough-counts")


def inspection_critical_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched inspection rows per critical flag, as tab-separated text."""
    return _written_counts(spark, study.inspection_critical_counts(spark, folder), "critical-counts")


def inspection_grade_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched inspection rows per grade, as tab-separated text."""
    return _written_counts(spark, study.inspection_grade_counts(spark, folder), "grade-counts")


def zip_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """The joined table per ZIP, as Parquet."""
    path = fresh_folder(spark, "zip-analysis")
    jobs.zip_analysis_job(spark, folder, path)
    return spark.read.parquet(path)
