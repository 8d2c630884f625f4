"""Each building block of the study run on its own over the whole input tables.

The reports in :mod:`area_analytics.study` compose these blocks; the functions here
expose one block at a time, with the study's own arguments, so each can be checked and
timed on real data. Every function takes a Spark session and the input folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from area_analytics import study
from area_analytics.functions import typing as ty
from area_analytics.functions.recode import in_domain, only_digits, percent_where, rounded_mean, substring_of
from area_analytics.functions.tokens import (
    array_to_columns,
    drop_prefixed,
    keep_width,
    pick_fields,
    split_fields,
    strip_edges,
    token_count,
    trim_fields,
)
from area_analytics.operators import filters, ml
from area_analytics.plans import complaints, inspections, model
from area_analytics.plans.complaints import COMPLAINT_FIELDS, COMPLAINT_WIDTH, HEADER_PREFIX
from area_analytics.plans.inspections import BOROUGHS, CRITICAL_FLAGS, GRADE_CODES, MIN_WIDTH
from area_analytics.sources import sinks, tables
from area_analytics.sources.tables import StudyTables
from area_analytics.workspace import fresh_folder

# Header names of the five kept complaint fields, as the export's header line has them.
COMPLAINT_HEADER_FIELDS = {
    "created": "Created Date",
    "zip": "Incident Zip",
    "borough": "Borough",
    "latitude": "Latitude",
    "longitude": "Longitude",
}
# First five export columns, named.
LEADING_COMPLAINT_COLUMNS = ["unique_key", "created", "closed", "agency", "agency_name"]


def _complaint_lines(spark: SparkSession, folder: str) -> DataFrame:
    return StudyTables(spark, folder).complaint_lines


def _inspection_lines(spark: SparkSession, folder: str) -> DataFrame:
    return StudyTables(spark, folder).inspection_lines


def _wide_inspections(spark: SparkSession, folder: str) -> DataFrame:
    fields = inspections.inspection_fields(_inspection_lines(spark, folder), keep=("line_id",))
    return fields.filter(F.col("tokens") >= MIN_WIDTH)


# --- filters and projections ---------------------------------------------------------


def filter_header_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Complaint lines that are neither empty nor start with the header prefix."""
    return drop_prefixed(_complaint_lines(spark, folder), "value", HEADER_PREFIX).select("line_id", "value")


def filter_field_count(spark: SparkSession, folder: str) -> DataFrame:
    """Complaint lines of exactly 39 quote-blind tokens."""
    return keep_width(_complaint_lines(spark, folder), "value", COMPLAINT_WIDTH).select("line_id", "value")


def project_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """The five kept fields of every 39-token complaint line."""
    lines = keep_width(_complaint_lines(spark, folder), "value", COMPLAINT_WIDTH)
    return lines.select("line_id", *pick_fields("value", COMPLAINT_FIELDS))


def project_from_both_ends(spark: SparkSession, folder: str) -> DataFrame:
    """The eight inspection fields, from both ends, of every line of 14 or more tokens."""
    return _wide_inspections(spark, folder).drop("tokens")


def filter_in_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Inspection lines whose borough and critical flag are accepted values or blank."""
    rows = _wide_inspections(spark, folder)
    ok = in_domain(F.col("borough"), BOROUGHS) & in_domain(F.col("critical"), CRITICAL_FLAGS)
    return rows.filter(ok).select("line_id", "borough", "critical")


def filter_digits(spark: SparkSession, folder: str) -> DataFrame:
    """Inspection lines whose ZIP and score are ASCII digits or blank."""
    rows = _wide_inspections(spark, folder)
    return rows.filter(only_digits(F.col("zip")) & only_digits(F.col("score"))).select("line_id", "zip", "score")


def filter_grade_code(spark: SparkSession, folder: str) -> DataFrame:
    """Inspection lines whose grade is a contiguous piece of the grade codes."""
    rows = _wide_inspections(spark, folder)
    return rows.filter(substring_of(F.col("grade"), GRADE_CODES)).select("line_id", "grade")


def filter_header_row(spark: SparkSession, folder: str) -> DataFrame:
    """Five complaint fields of every line wide enough to hold them, header rows dropped."""
    lines = _complaint_lines(spark, folder)
    fields = lines.filter(token_count("value") > max(COMPLAINT_FIELDS.values())).select(
        "line_id", *pick_fields("value", COMPLAINT_FIELDS)
    )
    return filters.drop_header_rows(fields, COMPLAINT_HEADER_FIELDS)


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows under positional names, then ZIP, critical flag and score renamed."""
    enriched = study.enrich_inspections(spark, folder)
    positional = enriched.toDF(*[f"_c{i}" for i in range(len(enriched.columns))])
    return filters.select_as(positional, {"_c1": "zip", "_c3": "critical", "_c4": "score"})


def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Per-ZIP score groups without those whose mean score is null."""
    groups = study.zip_letter_grades(spark, folder).select("zip", "average_score", "critical_percentage")
    return filters.drop_missing(groups, ["average_score"])


# --- aggregations ------------------------------------------------------------------------


def _typed_clean(spark: SparkSession, folder: str) -> DataFrame:
    return complaints.typed_complaints(study.clean_complaints(spark, folder))


def count_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct typed ZIPs of the clean complaints, null counting as one value.

    Merging equal tuples never changes which ZIPs occur, so the kept lines are read
    directly, without the tuple dedup.
    """
    zips = complaints.kept_complaint_lines(_complaint_lines(spark, folder)).select(ty.to_zip("zip").alias("zip"))
    return zips.distinct().agg(F.count(F.lit(1)).alias("n"))


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct borough texts of the clean complaints."""
    return study.clean_complaints(spark, folder).select("borough").distinct()


def mean_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Mean typed latitude and longitude of the clean complaints, nulls skipped."""
    typed = _typed_clean(spark, folder)
    return typed.agg(
        F.avg("latitude").cast("double").alias("mean_latitude"),
        F.avg("longitude").cast("double").alias("mean_longitude"),
    )


def _typed_scores(spark: SparkSession, folder: str) -> DataFrame:
    return inspections.typed_scores(study.enrich_inspections(spark, folder))


def group_mean_rounded(spark: SparkSession, folder: str) -> DataFrame:
    """Mean integer score per typed ZIP, rounded half-up to two decimals."""
    return _typed_scores(spark, folder).groupBy("zip").agg(rounded_mean("score").alias("average_score"))


def group_conditional_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of each typed ZIP's enriched rows flagged exactly Critical."""
    pct = percent_where(F.col("critical") == "Critical")
    return _typed_scores(spark, folder).groupBy("zip").agg(pct.alias("critical_percentage"))


def top_frequent_key(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent non-null complaint ZIP (ties to the smallest)."""
    return complaints.top_complaint_zips(study.complaint_counts_by_zip(spark, folder), k=1).select("zip", "row_count")


# --- column functions --------------------------------------------------------------------


def split_fields_block(spark: SparkSession, folder: str) -> DataFrame:
    """Quote-blind token arrays of every complaint line."""
    return _complaint_lines(spark, folder).select("line_id", split_fields("value").alias("tokens"))


def trim_fields_block(spark: SparkSession, folder: str) -> DataFrame:
    """Token arrays with control characters and spaces stripped from each token."""
    return _complaint_lines(spark, folder).select("line_id", trim_fields(split_fields("value")).alias("tokens"))


def strip_edges_block(spark: SparkSession, folder: str) -> DataFrame:
    """Clean complaints' last hand-off field with its first character and last three dropped.

    The hand-off file of clean complaints ends each line with one quoted field holding
    the longitude, a tab and the copy count, ``"<longitude><TAB><copies>"``; stripping
    one character in front and three behind recovers the longitude when the count has
    one digit, which is how the analysis reads that file.
    """
    clean = study.clean_complaints(spark, folder)
    last = F.concat(F.lit('"'), F.col("longitude"), F.lit("\t"), F.col("copies").cast("string"), F.lit('"'))
    return clean.select(
        "created", "zip", "borough", "latitude", last.alias("last_field"), strip_edges(last, 1, 3).alias("stripped")
    )


def join_fields_block(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows as comma-joined lines, blank positions kept."""
    return sinks.delimited_lines(study.enrich_inspections(spark, folder))


def array_to_columns_block(spark: SparkSession, folder: str) -> DataFrame:
    """The first five tokens of every 39-token complaint line as named columns."""
    lines = keep_width(_complaint_lines(spark, folder), "value", COMPLAINT_WIDTH)
    tokens = lines.select("line_id", split_fields("value").alias("tokens"))
    return array_to_columns(tokens, "tokens", LEADING_COMPLAINT_COLUMNS)


def cast_int(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows' ZIP and score as 32-bit integers (null when not one)."""
    enriched = study.enrich_inspections(spark, folder).select("zip", "score")
    return ty.cast_columns(enriched, {"zip": "int", "score": "int"})


def format_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The study report rendered as ``metric: value`` lines, with their position."""
    return sinks.report_lines(study.study_report(spark, folder))


def ml_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of the grade classifier, one row."""
    return ml.accuracy(study.zip_grade_classifier(spark, folder))


# --- sinks, written and read back ------------------------------------------------------------


def sink_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows written as sorted comma-joined part files; their lines read back."""
    path = fresh_folder(spark, "enriched-delimited")
    sinks.write_delimited(study.enrich_inspections(spark, folder), path, ordered=True)
    return spark.read.text(path)


def sink_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows per borough written as ``borough<TAB>count`` lines; read back."""
    path = fresh_folder(spark, "borough-counts")
    sinks.write_counts(study.inspection_borough_counts(spark, folder), ["borough"], "n", path)
    return spark.read.text(path)


def sink_report(spark: SparkSession, folder: str) -> DataFrame:
    """The study report written as one four-line text file; its lines read back."""
    path = fresh_folder(spark, "study-report-text")
    sinks.write_report(model.study_report(model.materialise(study.zip_analysis(spark, folder))), path)
    return spark.read.text(path)


def scan_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw complaint lines written as text files and scanned by the text reader.

    A line ends at a line feed, a carriage return or both, so a trailing carriage return
    does not survive.
    """
    path = fresh_folder(spark, "complaint-text")
    tables.read_table(spark, folder, tables.COMPLAINT_LINES).select("value").write.text(path)
    return tables.read_lines(spark, path)
