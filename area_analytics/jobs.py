"""Batch jobs that write the study's outputs, and a command line to run them.

Each job reads the input tables from one folder and writes under an output folder that
must not exist yet (nothing is overwritten or removed), except the ingest job, which
replaces the partitions of the export files it reads again, and the streaming and merge
jobs, which resume from the checkpoint in their output folder when run again after more
export files landed. Run, for example::

    python -m area_analytics.jobs study-report <input folder> <output folder>
    spark-submit --py-files area_analytics.zip area_analytics/jobs.py clean-complaints <in> <out>

(the second form ships the package, zipped, to the executors of a cluster).
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from area_analytics.operators import profiling
from area_analytics.plans import analysis, complaints, ingest, inspections, model, roundtrip
from area_analytics.sources import sinks
from area_analytics.sources.tables import COMPLAINT_LINES, INSPECTION_LINES, StudyTables
from area_analytics.streaming import analysis as stream_analysis
from area_analytics.streaming import complaints as stream_complaints
from area_analytics.streaming import inspections as stream_inspections
from area_analytics.streaming import runner, upsert
from area_analytics.workspace import checkpointed


def clean_complaints_job(spark: SparkSession, source: str, out: str) -> None:
    """Clean complaints as a headed CSV folder."""
    clean = complaints.clean_complaints(StudyTables(spark, source).complaint_lines)
    roundtrip.write_clean_complaints_csv(clean, out)


def count_complaint_records_job(spark: SparkSession, source: str, out: str) -> None:
    """``label<TAB>count`` of the raw complaint lines, one text line."""
    counted = complaints.count_complaint_records(StudyTables(spark, source).complaint_lines)
    sinks.write_counts(counted, ["label"], "records", out)


def complaint_rejects_job(spark: SparkSession, source: str, out: str) -> None:
    """Quarantine of the complaint cleaning: ``line_id, reason, tokens, value``."""
    rejects = complaints.complaint_rejects(StudyTables(spark, source).complaint_lines, with_value=True)
    rejects.write.parquet(out)


def clean_inspections_job(spark: SparkSession, source: str, out: str) -> None:
    """Pass-1 rows as headerless comma-joined text, blanks kept as empty fields."""
    clean = inspections.clean_inspections(StudyTables(spark, source).inspection_lines)
    sinks.write_delimited(clean, out)


def enrich_inspections_job(spark: SparkSession, source: str, out: str) -> None:
    """Pass-2 rows as headerless comma-joined text, a null flag as an empty field."""
    enriched = inspections.enrich_inspections(StudyTables(spark, source).inspection_lines)
    sinks.write_delimited(enriched, out)


def inspection_profiles_job(spark: SparkSession, source: str, out: str) -> None:
    """``value<TAB>count`` files per borough, critical flag and grade, plus the line count.

    All four profiles come from one grouping-sets pass over the enriched rows; the small
    result is checkpointed and each file is cut from it.
    """
    enriched = inspections.enrich_inspections(StudyTables(spark, source).inspection_lines)
    cols = ["borough", "critical", "grade"]
    profiles = checkpointed(profiling.profile_counts(enriched, cols))
    for col in cols:
        sinks.write_counts(profiles.filter(F.col("profile") == col).select(col, "n"), [col], "n", f"{out}/{col}")
    total = profiles.filter(F.col("profile") == "").select(F.lit(inspections.LINE_COUNT_LABEL).alias("label"), "n")
    sinks.write_counts(total, ["label"], "n", f"{out}/line_count")


def inspection_rejects_job(spark: SparkSession, source: str, out: str) -> None:
    """Quarantine of inspection pass 1: ``line_id, reason, value``."""
    rejects = inspections.inspection_rejects(StudyTables(spark, source).inspection_lines, with_value=True)
    rejects.write.parquet(out)


def ingest_exports_job(spark: SparkSession, source: str, out: str) -> None:
    """Typed tables and quarantines of both exports, by outcome and export file.

    Running it again into the same folder replaces the partitions of the files it sees.
    """
    t = StudyTables(spark, source)
    ingest.ingest_complaints_job(t.complaint_lines, f"{out}/complaints")
    ingest.ingest_inspections_job(t.inspection_lines, f"{out}/inspections")


def merge_complaints_job(spark: SparkSession, source: str, out: str, files_per_batch: int = 1) -> None:
    """Merge the complaint line table into the keyed table, export file by export file.

    ``out`` holds the keyed table versions and the checkpoint; running again with the
    same ``out`` after new files landed resumes where the last run stopped.
    """
    lines = runner.line_stream(spark, f"{source.rstrip('/')}/{COMPLAINT_LINES}.parquet", files_per_batch)
    runner.run(upsert.start_merge(lines, f"{out}/table", f"{out}/checkpoint"))


def _lines(spark: SparkSession, source: str, name: str, files_per_batch: int | None) -> DataFrame:
    return runner.line_stream(spark, f"{source.rstrip('/')}/{name}.parquet", files_per_batch)


def stream_complaint_counts_job(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> None:
    """Keep ``out/table`` (complaints per ZIP; newest complete version) current."""
    lines = _lines(spark, source, COMPLAINT_LINES, files_per_batch)
    runner.run(runner.start_complete(stream_complaints.complaint_counts_by_zip(lines), f"{out}/table", f"{out}/checkpoint"))


def stream_monthly_counts_job(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> None:
    """Keep ``out/table`` (complaints per ZIP and creation month) current."""
    lines = _lines(spark, source, COMPLAINT_LINES, files_per_batch)
    runner.run(runner.start_complete(stream_complaints.monthly_complaint_counts(lines), f"{out}/table", f"{out}/checkpoint"))


def stream_clean_inspections_job(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> None:
    """Append each new distinct enriched inspection row to ``out/rows``, rejects to ``out/quarantine``."""
    lines = _lines(spark, source, INSPECTION_LINES, files_per_batch)
    runner.run(
        runner.start_append(stream_inspections.enriched_rows(lines), f"{out}/rows", f"{out}/checkpoint-rows"),
        runner.start_append(stream_inspections.rejected_lines(lines), f"{out}/quarantine", f"{out}/checkpoint-quarantine"),
    )


def stream_zip_analysis_job(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> None:
    """Keep ``out/table`` (the ZIP analysis) current with both exports landed so far."""
    c = _lines(spark, source, COMPLAINT_LINES, files_per_batch)
    i = _lines(spark, source, INSPECTION_LINES, files_per_batch)
    result = stream_analysis.zip_analysis_from_totals(stream_analysis.zip_analysis_totals(c, i))
    runner.run(runner.start_complete(result, f"{out}/table", f"{out}/checkpoint"))


def zip_analysis_job(spark: SparkSession, source: str, out: str) -> None:
    """The joined per-ZIP table as Parquet."""
    t = StudyTables(spark, source)
    counts = complaints.complaint_counts_by_zip(complaints.clean_complaints(t.complaint_lines))
    scorecard = analysis.zip_scorecard(inspections.enrich_inspections(t.inspection_lines))
    analysis.zip_analysis(counts, scorecard).write.parquet(out)


def study_report_job(spark: SparkSession, source: str, out: str) -> None:
    """From raw exports to the four-line report, with the fitted model, if any, saved beside it."""
    t = StudyTables(spark, source)
    counts = complaints.complaint_counts_by_zip(complaints.clean_complaints(t.complaint_lines))
    scorecard = analysis.zip_scorecard(inspections.enrich_inspections(t.inspection_lines))
    table = model.materialise(analysis.zip_analysis(counts, scorecard))
    table.write.parquet(f"{out}/zip_analysis")
    fitted = model.fit_zip_classifier(table)
    if fitted[0] is not None:
        fitted[0].write().save(f"{out}/model")
    sinks.write_report(model.study_report(table, fitted), f"{out}/report")


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

JOBS: dict[str, Callable[[SparkSession, str, str], None]] = {
    "clean-complaints": clean_complaints_job,
    "count-complaint-records": count_complaint_records_job,
    "complaint-rejects": complaint_rejects_job,
    "clean-inspections": clean_inspections_job,
    "enrich-inspections": enrich_inspections_job,
    "inspection-profiles": inspection_profiles_job,
    "inspection-rejects": inspection_rejects_job,
    "ingest-exports": ingest_exports_job,
    "merge-complaints": merge_complaints_job,
    "stream-complaint-counts": stream_complaint_counts_job,
    "stream-monthly-counts": stream_monthly_counts_job,
    "stream-clean-inspections": stream_clean_inspections_job,
    "stream-zip-analysis": stream_zip_analysis_job,
    "zip-analysis": zip_analysis_job,
    "study-report": study_report_job,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="area-analytics", description="Run a job of the area analytics study.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source", help="folder holding complaint_lines, inspection_lines, zip_areas")
    parser.add_argument("out", help="output folder: new, or the same folder to resume a merge or stream job or to re-ingest")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"area-analytics {args.job}").getOrCreate()
    if spark.conf.get(STATE_STORE_CONF, None) is None:
        # Stream state holds every distinct record; keep it in RocksDB, off the JVM heap.
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)
    JOBS[args.job](spark, args.source, args.out)


if __name__ == "__main__":
    main()
