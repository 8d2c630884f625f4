"""The study in two stages with files between them.

Stage one cleans folders of raw export text and writes two CSV folders. Stage two starts
from such folders alone, so cleaned files from elsewhere can be analysed as well.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from area_analytics.plans import analysis, complaints, inspections, model, roundtrip
from area_analytics.sources import sinks
from area_analytics.sources.csv import read_csv
from area_analytics.sources.tables import read_lines


@dataclass(frozen=True)
class CleanedFolders:
    """Complaints as CSV with a header, inspections as CSV without one."""

    complaints: str
    inspections: str


def clean_exports(spark: SparkSession, complaint_folder: str, inspection_folder: str, cleaned: CleanedFolders) -> None:
    """Stage one: cleans the lines of all text files in two folders and writes the results."""
    clean = complaints.clean_complaints(read_lines(spark, complaint_folder))
    roundtrip.write_clean_complaints_csv(clean, cleaned.complaints)
    roundtrip.write_enriched_csv(inspections.enrich_inspections(read_lines(spark, inspection_folder)), cleaned.inspections)


def read_cleaned(spark: SparkSession, cleaned: CleanedFolders) -> tuple[DataFrame, DataFrame]:
    """Clean complaints and enriched inspections as they were written; a blank field is an empty text."""
    rows = read_csv(spark, cleaned.complaints, roundtrip.CLEAN_COMPLAINT_CSV_SCHEMA, header=True).toDF(*roundtrip.CLEAN_COMPLAINT_COLUMNS)
    return _blank_as_text(rows), _blank_as_text(roundtrip.read_enriched_csv(spark, cleaned.inspections))


def _blank_as_text(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.coalesce(name, F.lit("")).alias(name) if kind == "string" else F.col(name) for name, kind in rows.dtypes])


def analyse_cleaned(spark: SparkSession, cleaned: CleanedFolders, report_path: str | None = None) -> DataFrame:
    """Stage two: the per-ZIP analysis from cleaned files, and the study report as a text file."""
    clean, enriched = read_cleaned(spark, cleaned)
    table = analysis.zip_analysis(complaints.complaint_counts_by_zip(clean), analysis.zip_scorecard(enriched))
    table = model.materialise(table)
    if report_path:
        sinks.write_report(model.study_report(table), report_path)
    return table
