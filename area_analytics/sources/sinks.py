"""Writers for the study's outputs.

All writers go through Spark's output committer, so a lost executor's partial files never
become visible and a retried job leaves one copy. A single output file is produced only
for small results (counts by key, the four-line report); everything else is written in
parallel, one file per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from area_analytics.functions.tokens import join_fields
from area_analytics.sources.csv import CSV_QUOTING
from area_analytics.workspace import checkpointed


def _sorted_single(df: DataFrame, sort_by: Sequence[str] | None) -> DataFrame:
    # For results with a row for each key at most. The sort runs in parallel and is stored
    # reliably; the single writer then only streams the sorted ranges into one file.
    if sort_by:
        df = checkpointed(df.orderBy(*sort_by))
    return df.coalesce(1)


def write_csv(
    df: DataFrame,
    path: str,
    header: bool | Sequence[str] = False,
    sort_by: Sequence[str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """CSV with RFC 4180 quoting. ``header`` may be a list of header names to use.

    With ``sort_by``, the part files hold the sorted rows in the order of their names.
    Values are written exactly (the CSV writer would otherwise trim surrounding white
    space); empty strings and nulls are both written as empty fields.
    """
    if not isinstance(header, bool):
        df = df.toDF(*header)
        header = True
    if sort_by:
        df = df.orderBy(*sort_by)
    (
        df.write.mode(mode)
        .options(**CSV_QUOTING)
        .option("header", header)
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_lines(lines: DataFrame, path: str, single_file: bool = False, sort_by=None, mode: str = "errorifexists") -> None:
    """Text output from a one-column DataFrame of lines."""
    if single_file:
        lines = _sorted_single(lines, sort_by)
    lines.write.mode(mode).text(path)


def delimited_lines(df: DataFrame, sep: str = ",") -> DataFrame:
    """Each row joined by ``sep`` with no quoting; blanks and nulls become empty fields."""
    return df.select(join_fields([F.col(c).cast("string") for c in df.columns], sep).alias("value"))


def write_delimited(df: DataFrame, path: str, sep: str = ",", ordered: bool = False, mode: str = "errorifexists") -> None:
    """Headerless ``sep``-joined text, one row per line, blank positions kept.

    ``ordered`` sorts by all columns, through the part files in the order of their names.
    """
    if ordered:
        df = df.orderBy(*df.columns)
    delimited_lines(df, sep).write.mode(mode).text(path)


def count_lines(df: DataFrame, keys: Sequence[str], count: str) -> DataFrame:
    """``key<TAB>count`` lines (several keys are joined by tabs too)."""
    cols: list[Column] = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]
    return df.select(F.concat_ws("\t", *cols, F.col(count).cast("string")).alias("value"))


def write_counts(df: DataFrame, keys: Sequence[str], count: str, path: str, mode: str = "errorifexists") -> None:
    """Write ``key<TAB>count`` lines, in key order, as one file.

    Meant for profiles, which have one line per distinct value: the lines are sorted in
    parallel and only the final, small result passes through a single writer.
    """
    write_lines(count_lines(df, keys, count), path, single_file=True, sort_by=["value"], mode=mode)


def report_lines(report: DataFrame, fmt: str = "%s: %s") -> DataFrame:
    """Render ``position, metric, value`` rows as ``metric: value`` lines with position."""
    return report.select(
        "position",
        F.format_string(fmt, F.col("metric"), F.coalesce(F.col("value").cast("string"), F.lit("null"))).alias("value"),
    )


def write_report(report: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """The metric report as one text file, lines in position order."""
    lines = report_lines(report).coalesce(1).sortWithinPartitions("position").select("value")
    lines.write.mode(mode).text(path)
