"""The written outputs: formats, headers, ordering and single-file extracts."""

from __future__ import annotations

import glob
import os

import pytest

from area_analytics import jobs
from area_analytics.operators import profiling
from area_analytics.plans import complaints, inspections, roundtrip
from area_analytics.sources.tables import StudyTables
from tests.odd_rows import write_tables


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("odd-source")))


def _text(path: str) -> list[str]:
    lines = []
    for part in sorted(glob.glob(f"{path}/part-*")):
        with open(part, encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    return lines


def test_clean_complaints_folder_has_header_in_each_file(spark, source, scratch):
    out = f"{scratch}/clean"
    jobs.clean_complaints_job(spark, source, out)
    parts = sorted(glob.glob(f"{out}/part-*"))
    assert parts
    for part in parts:
        with open(part, encoding="utf-8") as fh:
            assert fh.readline().rstrip("\n") == "Created Date,Incident Zip,Borough,Latitude,Longitude,Copies"
    back = roundtrip.read_clean_complaints_csv(spark, out)
    clean = complaints.clean_complaints(StudyTables(spark, source).complaint_lines)
    assert back.count() == clean.count()
    assert back.agg({"copies": "sum"}).first()[0] == clean.agg({"copies": "sum"}).first()[0]


def test_count_records_is_one_tab_line(spark, source, scratch):
    out = f"{scratch}/records"
    jobs.count_complaint_records_job(spark, source, out)
    n = complaints.count_complaint_records(StudyTables(spark, source).complaint_lines).first().records
    assert _text(out) == [f"Lines in original dataset, before cleaning\t{n}"]


def test_enriched_text_keeps_blank_fields(spark, source, scratch):
    out = f"{scratch}/enriched"
    jobs.enrich_inspections_job(spark, source, out)
    lines = _text(out)
    enriched = inspections.enrich_inspections(StudyTables(spark, source).inspection_lines)
    assert len(lines) == enriched.count()
    assert all(line.count(",") >= 8 for line in lines)
    assert any(line.endswith(",") for line in lines)  # a null high-score flag is an empty last field


def test_inspection_profiles_are_tab_lines(spark, source, scratch):
    out = f"{scratch}/profiles"
    jobs.inspection_profiles_job(spark, source, out)
    enriched = inspections.enrich_inspections(StudyTables(spark, source).inspection_lines)
    for col in ("borough", "critical", "grade"):
        want = sorted(f"{r[col]}\t{r['n']}" for r in profiling.value_counts(enriched, col).collect())
        assert _text(f"{out}/{col}") == want
    assert _text(f"{out}/line_count") == [f"Total Unique Zipcodes:\t{enriched.count()}"]


def test_enriched_extract_is_one_sorted_file(spark, source, scratch):
    out = f"{scratch}/extract"
    enriched = inspections.enrich_inspections(StudyTables(spark, source).inspection_lines)
    roundtrip.write_enriched_csv(enriched, out)
    parts = glob.glob(f"{out}/part-*")
    assert len(parts) == 1
    back = roundtrip.read_enriched_csv(spark, out).collect()
    key = [tuple((v is not None, v if v is not None else "") for v in r) for r in back]
    # Empty text reads back as null; nulls sort first, as they were written.
    assert key == sorted(key)


def test_study_report_job(spark, source, scratch):
    out = f"{scratch}/study"
    jobs.study_report_job(spark, source, out)
    lines = _text(f"{out}/report")
    assert [line.split(":")[0] for line in lines] == [
        "accuracy",
        "pearson_critical_percentage",
        "pearson_average_score",
        "pearson_zip_grade",
    ]
    assert os.path.isdir(f"{out}/model")


def test_quarantines_keep_the_raw_line(spark, source, scratch):
    jobs.complaint_rejects_job(spark, source, f"{scratch}/c")
    jobs.inspection_rejects_job(spark, source, f"{scratch}/i")
    c = spark.read.parquet(f"{scratch}/c")
    i = spark.read.parquet(f"{scratch}/i")
    assert set(c.columns) == {"line_id", "reason", "tokens", "value"}
    assert set(i.columns) == {"line_id", "reason", "value"}
    assert {r.reason for r in c.collect()} == {"empty", "header", "width"}
    assert "short" in {r.reason for r in i.collect()}


@pytest.fixture()
def command_line(spark):
    """Run the command line in this session, restoring the state store setting after."""
    before = spark.conf.get(jobs.STATE_STORE_CONF, None)
    yield jobs.main
    if before is None:
        spark.conf.unset(jobs.STATE_STORE_CONF)
    else:
        spark.conf.set(jobs.STATE_STORE_CONF, before)


def test_command_line_stream_job_resumes_and_matches_batch(spark, source, scratch, command_line):
    from area_analytics import study

    command_line(["stream-zip-analysis", source, f"{scratch}/za"])
    command_line(["stream-zip-analysis", source, f"{scratch}/za"])  # nothing new landed: no change
    assert spark.conf.get(jobs.STATE_STORE_CONF) == jobs.ROCKSDB_PROVIDER
    from area_analytics.streaming import runner

    got = sorted(tuple(r) for r in runner.read_current(spark, f"{scratch}/za/table").collect())
    want = sorted(tuple(r) for r in study.zip_analysis(spark, source).collect())
    assert got == want and got


def test_command_line_ingest_rerun_and_merge(spark, source, scratch, command_line):
    from area_analytics import study
    from area_analytics.plans import ingest
    from area_analytics.streaming import upsert
    from tests.conftest import rows_of

    out = f"{scratch}/ingest"
    command_line(["ingest-exports", source, out])
    first = rows_of(ingest.read_ingested(spark, f"{out}/complaints", ingest.COMPLAINT_SCHEMA).collect())
    command_line(["ingest-exports", source, out])  # the same files again: partitions replaced
    assert rows_of(ingest.read_ingested(spark, f"{out}/complaints", ingest.COMPLAINT_SCHEMA).collect()) == first
    assert ingest.read_quarantine(spark, f"{out}/inspections").count() > 0

    merged = f"{scratch}/merged"
    command_line(["merge-complaints", source, merged])
    versions = spark.read.parquet(f"{merged}/table").count()
    command_line(["merge-complaints", source, merged])  # resumes; nothing new to merge
    assert spark.read.parquet(f"{merged}/table").count() == versions
    want = study.upsert_complaints_by_key(spark, source).collect()
    assert rows_of(upsert.current_complaints(spark, f"{merged}/table").collect()) == rows_of(want)
