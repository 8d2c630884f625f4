"""Typed ingestion against a brute-force parse with Python's csv module, and the jobs'
idempotent rewrite of an export file."""

from __future__ import annotations

import csv
from decimal import ROUND_HALF_UP, Decimal
import datetime as dt
import os

import pytest

from area_analytics.plans import ingest
from area_analytics.sources.tables import StudyTables
from tests.conftest import line_table, rows_of
from tests.odd_rows import complaint_values, inspection_values


def _fields(value: str) -> list[str]:
    text = value[:-1] if value.endswith("\r") else value
    return next(csv.reader([text])) if text else [""]


def _int(s, bits):
    try:
        v = int(s)
    except (TypeError, ValueError):
        return None
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) and s.strip().lstrip("+-").isdigit() else None


def _float(s):
    try:
        return float(s)
    except (TypeError, ValueError):
        return None


def _ts(s, fmt):
    try:
        return dt.datetime.strptime(s, fmt)
    except (TypeError, ValueError):
        return None


def expected_complaints(rows):
    typed, quarantined = [], []
    for line_id, file_name, _, value, ingested_at in rows:
        text = value[:-1] if value.endswith("\r") else value
        if text == "":
            continue
        f = _fields(value)
        if f[0] == "Unique Key":
            continue
        if len(f) != 38:
            quarantined.append((line_id, file_name, value))
            continue
        f = [x if x != "" else None for x in f]
        typed.append(
            (
                line_id,
                file_name,
                ingested_at,
                _int(f[0], 64),
                _ts(f[1], "%m/%d/%Y %I:%M:%S %p"),
                _ts(f[2], "%m/%d/%Y %I:%M:%S %p"),
                f[6],
                f[7],
                f[8],
                f[19],
                f[23],
                _float(f[35]),
                _float(f[36]),
            )
        )
    return typed, quarantined


def _day(s):
    t = _ts(s, "%m/%d/%Y")
    return t.date() if t else None


def expected_inspections(rows):
    typed, quarantined = [], []
    for line_id, file_name, _, value, _ in rows:
        f = _fields(value)
        if f[0] == "RESTAURANT_ID":
            continue
        text = value[:-1] if value.endswith("\r") else value
        if len(f) != 26 or text == "":
            quarantined.append((line_id, file_name, value))
            continue
        f = [x if x != "" else None for x in f]
        typed.append(
            (line_id, _int(f[0], 64), f[1], f[2], f[5], f[7], _day(f[8]), f[10], f[12], _int(f[13], 32), f[14], _day(f[16]), _float(f[18]), _float(f[19]))
        )
    return typed, quarantined


@pytest.fixture(scope="module")
def complaint_tables(spark, data_root):
    made = line_table(spark, complaint_values())
    sample = StudyTables(spark, os.path.join(data_root, "sf0.001")).complaint_lines
    return [made, sample]


@pytest.fixture(scope="module")
def inspection_tables(spark, data_root):
    made = line_table(spark, inspection_values())
    sample = StudyTables(spark, os.path.join(data_root, "sf0.001")).inspection_lines
    return [made, sample]


def test_complaints_match_brute_force(complaint_tables):
    for lines in complaint_tables:
        typed, quarantined = expected_complaints(lines.collect())
        assert rows_of(ingest.ingest_complaint_exports(lines).collect()) == rows_of(typed)
        assert rows_of(ingest.complaint_quarantine(lines).collect()) == rows_of(quarantined)


def test_inspections_match_brute_force(inspection_tables):
    for lines in inspection_tables:
        typed, quarantined = expected_inspections(lines.collect())
        assert rows_of(ingest.ingest_inspection_exports(lines).collect()) == rows_of(typed)
        assert rows_of(ingest.inspection_quarantine(lines).collect()) == rows_of(quarantined)


def test_quoted_fields_lose_quotes(spark):
    lines = line_table(spark, complaint_values())
    descriptors = {r.descriptor for r in ingest.ingest_complaint_exports(lines).collect()}
    assert "3, or more" in descriptors


def test_rerunning_a_file_adds_nothing(spark, scratch):
    lines = line_table(spark, complaint_values())
    root = f"{scratch}/complaints"
    ingest.ingest_complaints_job(lines, root)
    first = rows_of(ingest.read_ingested(spark, root, ingest.COMPLAINT_SCHEMA).collect())
    quarantined = rows_of(ingest.read_quarantine(spark, root).collect())
    ingest.ingest_complaints_job(lines, root)
    assert rows_of(ingest.read_ingested(spark, root, ingest.COMPLAINT_SCHEMA).collect()) == first
    assert rows_of(ingest.read_quarantine(spark, root).collect()) == quarantined
    assert first == rows_of(ingest.ingest_complaint_exports(lines).collect())
    assert quarantined == rows_of(ingest.complaint_quarantine(lines).collect())
    assert quarantined


def test_late_complaints(spark):
    # Made-up lines: created in January 2019, delivered in files landing in March and June.
    from tests.odd_rows import complaint_line

    rows = [
        (1, "f1", 1, complaint_line(1), dt.datetime(2019, 2, 1, 5)),
        (2, "f2", 1, complaint_line(2), dt.datetime(2019, 3, 1, 5)),
        (3, "f3", 1, complaint_line(3), dt.datetime(2019, 6, 2, 5)),
        (4, "f4", 1, complaint_line(4, created="bad"), dt.datetime(2019, 6, 2, 5)),
    ]
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, value string, ingested_at timestamp")
    late = {r.line_id: r.months_late for r in ingest.late_complaints(ingest.ingest_complaint_exports(lines)).collect()}
    assert late == {2: 1, 3: 4}


def test_upsert_matches_brute_force(spark, data_root, tmp_path_factory):
    from area_analytics import study
    from tests.odd_rows import write_tables

    made = write_tables(spark, str(tmp_path_factory.mktemp("upsert-odd")))
    for folder in (made, os.path.join(data_root, "sf0.001")):
        lines = StudyTables(spark, folder).complaint_lines.collect()
        typed, _ = expected_complaints(lines)
        line_no = {r.line_id: r.line_no for r in lines}
        best = {}
        for row in typed:
            line_id, file_name, ingested_at, key = row[0], row[1], row[2], row[3]
            if key is None:
                continue
            rank = (ingested_at, file_name, line_no[line_id])
            if key not in best or rank > best[key][0]:
                best[key] = (rank, (key, row[4], row[5], row[9], row[8], row[10], file_name, line_id))
        got = study.upsert_complaints_by_key(spark, folder).collect()
        assert rows_of(got) == rows_of([v for _, v in best.values()])


def test_resolution_days_match_brute_force(spark, data_root):
    from area_analytics import study

    folder = os.path.join(data_root, "sf0.001")
    current = ingest.upsert_complaints_by_key(StudyTables(spark, folder).complaint_lines).collect()
    groups = {}
    for r in current:
        if r.created_at is None or r.closed_at is None or r.closed_at < r.created_at:
            continue
        z = r.incident_zip.strip() if r.incident_zip else None
        z = int(z) if z and z.isdigit() and int(z) < 2**31 else None
        groups.setdefault(z, []).append((r.closed_at - r.created_at).total_seconds())
    got = {r.zip: r for r in study.complaint_resolution_days(spark, folder).collect()}
    assert set(got) == set(groups)
    for z, secs in groups.items():
        assert got[z].closed == len(secs)
        exact = Decimal(int(sum(secs))) / Decimal(len(secs) * 86400)
        assert got[z].mean_days == float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert got[z].median_days * 86400 in secs


def test_score_trend_matches_brute_force(spark, data_root):
    from area_analytics import study

    folder = os.path.join(data_root, "sf0.001")
    typed = ingest.ingest_inspection_exports(StudyTables(spark, folder).inspection_lines).collect()
    best = {}
    for r in typed:
        if r.restaurant_id is None or r.inspection_date is None or r.score is None:
            continue
        if r.inspection_date == dt.date(1900, 1, 1):
            continue
        k = (r.restaurant_id, r.inspection_date)
        best[k] = max(best.get(k, r.score), r.score)
    want = []
    prev = {}
    for (rid, day), score in sorted(best.items()):
        p = prev.get(rid)
        want.append((rid, day, score, p, None if p is None else score - p))
        prev[rid] = score
    assert rows_of(study.restaurant_score_trend(spark, folder).collect()) == rows_of(want)


def header_and(values):
    header = complaint_values()[0]
    assert header.startswith("Unique Key")
    return [header, *values]


def test_export_without_a_typed_or_a_bad_line(spark, scratch):
    for name, values in (("header", header_and([])), ("malformed", header_and(["one,two", "three"]))):
        root = f"{scratch}/{name}"
        ingest.ingest_complaints_job(line_table(spark, values), root)
        typed = ingest.read_ingested(spark, root, ingest.COMPLAINT_SCHEMA)
        assert typed.columns == ingest.COMPLAINT_SCHEMA.fieldNames() and typed.count() == 0
        assert ingest.read_quarantine(spark, root).count() == len(values) - 1


def test_corrected_export_leaves_no_old_rows(spark, scratch):
    good = next(v for v in complaint_values() if len(next(csv.reader([v]), [])) == 38 and not v.startswith("Unique Key"))
    ingest.ingest_complaints_job(line_table(spark, header_and([good, "bad,line"])), f"{scratch}/t")
    assert ingest.read_quarantine(spark, f"{scratch}/t").count() == 1
    ingest.ingest_complaints_job(line_table(spark, header_and([good, good])), f"{scratch}/t")
    assert ingest.read_quarantine(spark, f"{scratch}/t").count() == 0
    assert ingest.read_ingested(spark, f"{scratch}/t", ingest.COMPLAINT_SCHEMA).count() == 2
    ingest.ingest_complaints_job(line_table(spark, header_and([])), f"{scratch}/t")
    assert ingest.read_ingested(spark, f"{scratch}/t", ingest.COMPLAINT_SCHEMA).count() == 0
