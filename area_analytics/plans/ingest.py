"""Typed ingestion of raw export lines, with a quarantine for lines of the wrong shape.

Unlike the quote-blind cleaning, ingestion parses each line as proper CSV (quoted fields
may hold commas; a doubled quote is one quote) with a declared schema, in the JVM's CSV
parser via ``from_csv``. A line of exactly the export's field count becomes one typed row;
every other line goes to quarantine with its id and raw text.

The ``*_job`` functions write the typed rows and the quarantine in one pass, partitioned
by outcome and export file with dynamic partition overwrite, so re-ingesting a file
replaces its partitions and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from area_analytics.functions import typing as ty
from area_analytics.sources.csv import parse_csv_fields

COMPLAINT_FIELD_COUNT = 38
INSPECTION_FIELD_COUNT = 26
# First field of a header line in each export.
COMPLAINT_HEADER_KEY = "Unique Key"
INSPECTION_HEADER_KEY = "RESTAURANT_ID"

COMPLAINT_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("unique_key", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("closed_at", T.TimestampType()),
        T.StructField("descriptor", T.StringType()),
        T.StructField("location_type", T.StringType()),
        T.StructField("incident_zip", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

INSPECTION_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("restaurant_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("boro", T.StringType()),
        T.StructField("zipcode", T.StringType()),
        T.StructField("cuisine", T.StringType()),
        T.StructField("inspection_date", T.DateType()),
        T.StructField("violation_code", T.StringType()),
        T.StructField("critical_flag", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("grade", T.StringType()),
        T.StructField("record_date", T.DateType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)


def without_trailing_cr(value: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(value, r"\r\z", "")


def _parsed(lines: DataFrame, n_fields: int, keep: list[str]) -> DataFrame:
    # Parsed rows come out of a one-row generator so that the header and shape filters
    # below read the parse result instead of each re-parsing the line (Catalyst would
    # otherwise copy the parse expression into every pushed-down predicate).
    text = without_trailing_cr(F.col("value"))
    row = F.struct(*[F.col(k) for k in keep], F.col("value"), text.alias("text"), parse_csv_fields(text, n_fields).alias("p"))
    return lines.select(F.inline(F.array(row)))


def _field(i: int) -> Column:
    """Field ``i`` of the parsed line; empty fields are null."""
    return F.nullif(F.col(f"p.f{i}"), F.lit(""))


def _has_key(header_key: str) -> Column:
    return F.coalesce(F.col("p.f0") == header_key, F.lit(False))


def _well_formed() -> Column:
    # An empty line parses as all-null without a malformed marker; it has one field.
    return F.col("p._malformed").isNull() & (F.col("text") != "")


def parse_complaint_exports(lines: DataFrame) -> DataFrame:
    """Every non-empty, non-header complaint line, parsed, with ``ok`` marking the right shape."""
    return _all_complaint_lines(lines).filter(~F.col("skip")).drop("skip")


def _all_complaint_lines(lines: DataFrame) -> DataFrame:
    """Every complaint line, parsed, with ``skip`` marking empty and header lines."""
    parsed = _parsed(lines, COMPLAINT_FIELD_COUNT, ["line_id", "file_name", "line_no", "ingested_at"])
    return parsed.select(
        (F.coalesce(F.col("text") == "", F.lit(True)) | _has_key(COMPLAINT_HEADER_KEY)).alias("skip"),
        "line_id",
        "file_name",
        "line_no",
        "ingested_at",
        "value",
        _well_formed().alias("ok"),
        ty.to_long(_field(0)).alias("unique_key"),
        ty.to_timestamp(_field(1)).alias("created_at"),
        ty.to_timestamp(_field(2)).alias("closed_at"),
        _field(6).alias("descriptor"),
        _field(7).alias("location_type"),
        _field(8).alias("incident_zip"),
        _field(19).alias("status"),
        _field(23).alias("borough"),
        ty.to_double(_field(35)).alias("latitude"),
        ty.to_double(_field(36)).alias("longitude"),
    )


def ingest_complaint_exports(lines: DataFrame) -> DataFrame:
    """Typed complaint rows: one per well-formed line, repeated lines and keys kept."""
    return parse_complaint_exports(lines).filter("ok").select(*COMPLAINT_SCHEMA.fieldNames())


def complaint_quarantine(lines: DataFrame) -> DataFrame:
    """Complaint lines of the wrong shape: ``line_id, file_name, value``."""
    return parse_complaint_exports(lines).filter(~F.col("ok")).select("line_id", "file_name", "value")


def parse_inspection_exports(lines: DataFrame) -> DataFrame:
    """Every non-header inspection line, parsed, with ``ok`` marking the right shape."""
    return _all_inspection_lines(lines).filter(~F.col("skip")).drop("skip")


def _all_inspection_lines(lines: DataFrame) -> DataFrame:
    """Every inspection line, parsed, with ``skip`` marking header lines."""
    parsed = _parsed(lines, INSPECTION_FIELD_COUNT, ["line_id", "file_name"])

    def date(i: int) -> Column:
        return F.to_date(ty.to_timestamp(_field(i), ty.EXPORT_DATE))

    return parsed.select(
        _has_key(INSPECTION_HEADER_KEY).alias("skip"),
        "line_id",
        "file_name",
        "value",
        _well_formed().alias("ok"),
        ty.to_long(_field(0)).alias("restaurant_id"),
        _field(1).alias("name"),
        _field(2).alias("boro"),
        _field(5).alias("zipcode"),
        _field(7).alias("cuisine"),
        date(8).alias("inspection_date"),
        _field(10).alias("violation_code"),
        _field(12).alias("critical_flag"),
        ty.to_int(_field(13)).alias("score"),
        _field(14).alias("grade"),
        date(16).alias("record_date"),
        ty.to_double(_field(18)).alias("latitude"),
        ty.to_double(_field(19)).alias("longitude"),
    )


def ingest_inspection_exports(lines: DataFrame) -> DataFrame:
    """Typed inspection rows: one per well-formed line, repeated lines kept."""
    return parse_inspection_exports(lines).filter("ok").select(*INSPECTION_SCHEMA.fieldNames())


def inspection_quarantine(lines: DataFrame) -> DataFrame:
    """Inspection lines of the wrong shape: ``line_id, file_name, value``."""
    return parse_inspection_exports(lines).filter(~F.col("ok")).select("line_id", "file_name", "value")


# Columns of the keyed complaint table: the ordering fields and the reported fields.
KEYED_COLUMNS = [
    "unique_key",
    "ingested_at",
    "file_name",
    "line_no",
    "created_at",
    "closed_at",
    "status",
    "incident_zip",
    "borough",
    "line_id",
]
KEYED_SCHEMA = T.StructType([T.StructField("line_no", T.IntegerType()) if c == "line_no" else COMPLAINT_SCHEMA[c] for c in KEYED_COLUMNS])
CURRENT_COLUMNS = ["unique_key", "created_at", "closed_at", "status", "incident_zip", "borough", "file_name", "line_id"]


def latest_rows(rows: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Per complaint key, the keyed-table row of the latest line, with the columns ``more``.

    Latest means greatest (ingested_at, file_name, line_no). A max over a struct led by
    those fields is an ordinary aggregate with a map-side partial step, so a key
    repeated on many lines is reduced before the shuffle, and the result does not
    depend on the order rows are merged in; merging the same rows twice changes nothing.
    """
    rest = [c for c in KEYED_COLUMNS if c not in ("unique_key", "ingested_at", "file_name", "line_no")] + list(more)
    latest = F.max(F.struct("ingested_at", "file_name", "line_no", *rest)).alias("latest")
    return (
        rows.filter(F.col("unique_key").isNotNull())
        .groupBy("unique_key")
        .agg(latest)
        .select("unique_key", *[F.col(f"latest.{c}").alias(c) for c in [*KEYED_COLUMNS[1:], *more]])
    )


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One current row per complaint key, in the reported columns."""
    return latest_rows(rows).select(*CURRENT_COLUMNS)


def upsert_complaints_by_key(lines: DataFrame) -> DataFrame:
    """Current version of every complaint key over all exports."""
    return latest_per_key(parse_complaint_exports(lines).filter("ok"))


def current_complaints(lines: DataFrame) -> DataFrame:
    """Current version of every complaint key: ``unique_key, created_at, incident_zip, latitude, longitude``."""
    latest = latest_rows(parse_complaint_exports(lines).filter("ok"), more=("latitude", "longitude"))
    return latest.select("unique_key", "created_at", "incident_zip", "latitude", "longitude")


def late_complaints(typed: DataFrame) -> DataFrame:
    """Lines delivered in a file later than the month after their creation month.

    The delivery month is read on the UTC calendar (files land in UTC); the creation
    month is the wall-clock month of the export's own timestamp.
    """
    months_late = ty.utc_month_index("ingested_at") - 1 - ty.month_index("created_at")
    return (
        typed.filter(F.col("created_at").isNotNull())
        .select("line_id", "unique_key", "created_at", "ingested_at", months_late.cast("int").alias("months_late"))
        .filter(F.col("months_late") >= 1)
    )


# --- jobs -------------------------------------------------------------------------------

TYPED, QUARANTINED, SKIPPED = "typed", "quarantined", "skipped"


def _write_both(parsed: DataFrame, columns: list[str], root: str) -> None:
    """One pass over the parsed lines writes the typed rows and the quarantine.

    Both land in one folder per export file, told apart by ``outcome``. Dynamic partition
    overwrite replaces the folders of the files in a run, so re-ingesting a corrected file
    leaves neither old rows nor old quarantined lines of it. Header and empty lines leave
    a mark without content, so that this holds for a file with nothing else in it.
    """
    outcome = F.when(F.col("skip"), F.lit(SKIPPED)).when(F.col("ok"), F.lit(TYPED)).otherwise(F.lit(QUARANTINED))
    rows = parsed.select(
        *[c for c in columns if c != "file_name"],
        F.when(~F.col("ok") & ~F.col("skip"), F.col("value")).alias("value"),
        outcome.alias("outcome"),
        "file_name",
    )
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name")
        .parquet(root)
    )


def ingest_complaints_job(lines: DataFrame, root: str) -> None:
    """Write typed complaints and quarantined lines under ``root`` in one pass."""
    _write_both(_all_complaint_lines(lines), COMPLAINT_SCHEMA.fieldNames(), root)


def ingest_inspections_job(lines: DataFrame, root: str) -> None:
    """Write typed inspections and quarantined lines under ``root`` in one pass."""
    _write_both(_all_inspection_lines(lines), INSPECTION_SCHEMA.fieldNames(), root)


def read_ingested(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The typed table written by an ingest job, with its declared schema, columns in order."""
    extra = [] if "file_name" in schema.fieldNames() else [T.StructField("file_name", T.StringType())]
    full = T.StructType(list(schema.fields) + extra)
    full = full.add("outcome", T.StringType())
    return spark.read.schema(full).parquet(root).filter(F.col("outcome") == TYPED).select(*schema.fieldNames())


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined lines written by an ingest job: ``line_id, file_name, value``."""
    schema = "line_id bigint, value string, outcome string, file_name string"
    rows = spark.read.schema(schema).parquet(root).filter(F.col("outcome") == QUARANTINED)
    return rows.select("line_id", "file_name", "value")
