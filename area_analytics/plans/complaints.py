"""Food-poisoning complaints: cleaning raw export lines, typing and profiling them.

Raw lines are split quote-blind at commas. A complete line with a location has 39 tokens;
header lines start with ``U``. Cleaning keeps five fields of each complete line and
merges equal five-field tuples, remembering how many lines gave each tuple (``copies``).
Every count below is over those distinct tuples, so a line repeated in several exports or
a complaint re-exported unchanged counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from area_analytics.functions import typing as ty
from area_analytics.functions.tokens import pick_fields, token_count
from area_analytics.operators.dedup import dedup_with_count

# Token positions of the kept fields in a raw complaint line.
COMPLAINT_FIELDS = {"created": 1, "zip": 8, "borough": 23, "latitude": 35, "longitude": 36}
# Tokens of a complete complaint line (38 fields plus the comma inside the quoted location).
COMPLAINT_WIDTH = 39
# Header lines start with this character.
HEADER_PREFIX = "U"
# Header of the written clean complaint folder.
CLEAN_COMPLAINT_HEADER = ["Created Date", "Incident Zip", "Borough", "Latitude", "Longitude", "Copies"]
# Label of the raw line count.
RECORD_COUNT_LABEL = "Lines in original dataset, before cleaning"


def is_data_line(value="value"):
    """Not empty and not a header line."""
    v = F.col(value) if isinstance(value, str) else value
    return (v != "") & ~v.startswith(HEADER_PREFIX)


def kept_complaint_lines(lines: DataFrame) -> DataFrame:
    """The five fields of every complete, non-header line, as text, one row per line."""
    return lines.filter(is_data_line() & (token_count("value") == COMPLAINT_WIDTH)).select(
        *pick_fields("value", COMPLAINT_FIELDS)
    )


def clean_complaints(lines: DataFrame) -> DataFrame:
    """Distinct (created, zip, borough, latitude, longitude) tuples with ``copies``."""
    return dedup_with_count(kept_complaint_lines(lines), list(COMPLAINT_FIELDS), count_as="copies")


def typed_complaints(clean: DataFrame) -> DataFrame:
    """Integer ZIP and ``decimal(10,6)`` coordinates, as the analysis reads them."""
    return clean.select(
        "created",
        ty.to_zip("zip").alias("zip"),
        "borough",
        ty.to_decimal("latitude").alias("latitude"),
        ty.to_decimal("longitude").alias("longitude"),
        "copies",
    )


def complaint_counts_by_zip(clean: DataFrame) -> DataFrame:
    """Distinct complaint tuples per typed ZIP (null ZIP is a group): ``zip, row_count``."""
    return clean.groupBy(ty.to_zip("zip").alias("zip")).agg(F.count(F.lit(1)).alias("row_count"))


def top_complaint_zips(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` non-null ZIPs with most complaints, ties to the smaller ZIP, ranked 1..k."""
    top = counts.filter(F.col("zip").isNotNull()).orderBy(F.desc("row_count"), F.asc("zip")).limit(k)
    return _rank(top, [F.desc("row_count"), F.asc("zip")]).select("rank", "zip", "row_count")


def _rank(df: DataFrame, order) -> DataFrame:
    # Only ever applied to an already-limited handful of rows.
    from pyspark.sql import Window

    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def monthly_complaint_counts(clean: DataFrame) -> DataFrame:
    """Distinct complaints per typed ZIP and month of creation (unparseable dates left out)."""
    created = ty.to_timestamp("created")
    return (
        clean.select(ty.to_zip("zip").alias("zip"), F.trunc(F.to_date(created), "month").alias("month"))
        .filter(F.col("month").isNotNull())
        .groupBy("zip", "month")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def complaint_borough_counts(clean: DataFrame) -> DataFrame:
    """Distinct complaint tuples per exact borough text."""
    return clean.groupBy("borough").agg(F.count(F.lit(1)).alias("n"))


def profile_complaints(clean: DataFrame) -> DataFrame:
    """One-row profile: column count, distinct ZIPs, boroughs, mean position, top ZIP.

    All four measures come from one grouping-sets aggregation over the clean tuples
    (per ZIP, per borough, overall), so the clean table is produced once; the final
    single-row aggregate only sees one row per ZIP and borough.
    """
    typed = clean.select(
        ty.to_zip("zip").alias("zip"),
        "borough",
        ty.to_decimal("latitude").alias("lat"),
        ty.to_decimal("longitude").alias("lon"),
    )
    sets = typed.groupingSets([["zip"], ["borough"], []], "zip", "borough").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("lat").alias("lat_sum"),
        F.count("lat").alias("lat_n"),
        F.sum("lon").alias("lon_sum"),
        F.count("lon").alias("lon_n"),
        F.grouping_id().alias("gid"),
    )
    # grouping_id bits follow (zip, borough): per-ZIP rows are 1, per-borough 2, overall 3.
    per_zip, per_borough, overall = F.col("gid") == 1, F.col("gid") == 2, F.col("gid") == 3
    top = F.max(
        F.when(per_zip & F.col("zip").isNotNull(), F.struct(F.col("n"), (-F.col("zip")).alias("neg_zip"), F.col("zip")))
    )
    return sets.agg(
        F.lit(len(COMPLAINT_FIELDS)).cast("int").alias("n_columns"),
        F.count_if(per_zip).alias("distinct_zips"),
        F.array_sort(F.collect_list(F.when(per_borough, F.col("borough")))).alias("boroughs"),
        F.try_divide(F.max(F.when(overall, F.col("lat_sum"))), F.max(F.when(overall, F.col("lat_n"))))
        .cast("double")
        .alias("mean_latitude"),
        F.try_divide(F.max(F.when(overall, F.col("lon_sum"))), F.max(F.when(overall, F.col("lon_n"))))
        .cast("double")
        .alias("mean_longitude"),
        top.getField("zip").alias("top_zip"),
    )


def count_complaint_records(lines: DataFrame, label: str = RECORD_COUNT_LABEL) -> DataFrame:
    """Labelled count of the non-empty, non-header lines; width and content do not matter."""
    return lines.filter(is_data_line()).agg(F.count(F.lit(1)).alias("records")).select(
        F.lit(label).alias("label"), "records"
    )


def complaint_rejects(lines: DataFrame, with_value: bool = False) -> DataFrame:
    """Every line the cleaning drops: ``line_id``, reason (empty, header, width), tokens.

    ``with_value`` keeps the raw line, for the quarantine folder.
    """
    v = F.col("value")
    n = token_count(v)
    reason = (
        F.when(v == "", F.lit("empty"))
        .when(v.startswith(HEADER_PREFIX), F.lit("header"))
        .when(n != COMPLAINT_WIDTH, F.lit("width"))
    )
    cols = ["line_id", "reason", "tokens"] + (["value"] if with_value else [])
    return (
        lines.select("line_id", "value", reason.alias("reason"), n.alias("tokens"))
        .filter(F.col("reason").isNotNull())
        .select(*cols)
    )


def complaint_key_versions(lines: DataFrame) -> DataFrame:
    """Complaint keys found on two or more data lines, with distinct versions and files.

    A version is the line text without one trailing carriage return; its digest stands for
    it, so that no text is shuffled.
    """
    data = lines.filter(is_data_line()).select(
        F.substring_index("value", ",", 1).alias("unique_key"),
        F.unhex(F.sha2(F.regexp_replace("value", r"\r\z", ""), 256)).alias("version"),
        "file_name",
    )
    return (
        data.groupBy("unique_key")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("version").alias("versions"),
            F.count_distinct("file_name").alias("files"),
        )
        .filter(F.col("lines") >= 2)
    )
