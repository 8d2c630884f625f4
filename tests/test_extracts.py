"""Reports handed on as files: the written format, and the rows that come back."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest

from area_analytics import extracts, study
from area_analytics.sources.tables import StudyTables
from area_analytics.workspace import shared_root

# First folder name of each report, and how one of its lines or files looks.
WRITTEN = {
    "clean_complaints": ("clean-complaints", "Created Date,Incident Zip,Borough,Latitude,Longitude,Copies"),
    "count_complaint_records": ("complaint-records", "\t"),
    "complaint_rejects": ("complaint-rejects", None),
    "clean_inspections": ("clean-inspections", ","),
    "enrich_inspections": ("enriched-inspections", ","),
    "inspection_rejects": ("inspection-rejects", None),
    "inspection_borough_counts": ("borough-counts", "\t"),
    "inspection_critical_counts": ("critical-counts", "\t"),
    "inspection_grade_counts": ("grade-counts", "\t"),
    "zip_analysis": ("zip-analysis", None),
}


def _parts(spark, name: str) -> list[str]:
    root = shared_root(spark).removeprefix("file:")
    return [p for p in glob.glob(f"{root}/{name}-*/part-*") if os.path.getsize(p)]


@pytest.mark.parametrize("name", WRITTEN)
def test_written_report_equals_the_lazy_one(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.001")
    label, sign = WRITTEN[name]
    before = set(_parts(spark, label))
    found, want = getattr(extracts, name)(spark, folder), getattr(study, name)(spark, folder)
    assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in want.schema]
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, want.collect()))
    new = set(_parts(spark, label)) - before
    assert new
    for part in new:
        if sign is None:
            assert part.endswith(".parquet")
        else:
            with open(part, encoding="utf-8") as file:
                assert sign in file.readline()


def test_text_exports_give_the_same_reports_as_line_tables(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    tables = StudyTables(spark, folder)
    for name in ("complaint_lines", "inspection_lines"):
        getattr(tables, name).select("value").write.text(f"{scratch}/{name}")
    for report in (study.clean_complaints, study.count_complaint_records, study.enrich_inspections, study.zip_analysis):
        found, want = report(spark, str(scratch)), report(spark, folder)
        assert Counter(map(tuple, found.collect())) == Counter(map(tuple, want.collect())) != Counter()
