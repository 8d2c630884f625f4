"""Every report with reference SQL, compared row for row with DuckDB on three inputs:
the made-up odd rows, the smallest sample folder, and the odd-row sample folder."""

from __future__ import annotations

import os

import duckdb
import pytest

from area_analytics import study
from area_analytics.plans import analysis_sql, audit_sql, complaints_sql, inspections_sql, model_sql, roundtrip_sql
from area_analytics.streaming import reference_sql
from tests.conftest import rows_of
from tests.odd_rows import write_tables

CASES = {
    "clean_complaints": (study.clean_complaints, complaints_sql.CLEAN_COMPLAINTS_SQL),
    "typed_complaints": (study.typed_complaints, complaints_sql.TYPED_COMPLAINTS_SQL),
    "complaint_counts_by_zip": (study.complaint_counts_by_zip, complaints_sql.COMPLAINT_COUNTS_BY_ZIP_SQL),
    "top_complaint_zips": (study.top_complaint_zips, complaints_sql.TOP_COMPLAINT_ZIPS_SQL),
    "profile_complaints": (study.profile_complaints, complaints_sql.PROFILE_COMPLAINTS_SQL),
    "monthly_complaint_counts": (study.monthly_complaint_counts, complaints_sql.MONTHLY_COMPLAINT_COUNTS_SQL),
    "complaint_borough_counts": (study.complaint_borough_counts, complaints_sql.COMPLAINT_BOROUGH_COUNTS_SQL),
    "count_complaint_records": (study.count_complaint_records, complaints_sql.COUNT_COMPLAINT_RECORDS_SQL),
    "complaint_line_widths": (study.complaint_line_widths, complaints_sql.COMPLAINT_LINE_WIDTHS_SQL),
    "complaint_rejects": (study.complaint_rejects, complaints_sql.COMPLAINT_REJECTS_SQL),
    "complaint_key_versions": (study.complaint_key_versions, complaints_sql.COMPLAINT_KEY_VERSIONS_SQL),
    "clean_inspections": (study.clean_inspections, inspections_sql.CLEAN_INSPECTIONS_SQL),
    "enrich_inspections": (study.enrich_inspections, inspections_sql.ENRICH_INSPECTIONS_SQL),
    "inspection_borough_counts": (study.inspection_borough_counts, inspections_sql.INSPECTION_BOROUGH_COUNTS_SQL),
    "inspection_critical_counts": (study.inspection_critical_counts, inspections_sql.INSPECTION_CRITICAL_COUNTS_SQL),
    "inspection_grade_counts": (study.inspection_grade_counts, inspections_sql.INSPECTION_GRADE_COUNTS_SQL),
    "inspection_line_count": (study.inspection_line_count, inspections_sql.INSPECTION_LINE_COUNT_SQL),
    "inspection_distinct_zips": (study.inspection_distinct_zips, inspections_sql.INSPECTION_DISTINCT_ZIPS_SQL),
    "inspection_line_widths": (study.inspection_line_widths, inspections_sql.INSPECTION_LINE_WIDTHS_SQL),
    "inspection_rejects": (study.inspection_rejects, inspections_sql.INSPECTION_REJECTS_SQL),
    "inspections_for_zip": (study.inspections_for_zip, inspections_sql.INSPECTIONS_FOR_ZIP_SQL),
    "high_score_counts_by_zip": (study.high_score_counts_by_zip, inspections_sql.HIGH_SCORE_COUNTS_BY_ZIP_SQL),
    "zip_scorecard": (study.zip_scorecard, analysis_sql.ZIP_SCORECARD_SQL),
    "zip_letter_grades": (study.zip_letter_grades, analysis_sql.ZIP_LETTER_GRADES_SQL),
    "zip_analysis": (study.zip_analysis, analysis_sql.ZIP_ANALYSIS_SQL),
    "zip_analysis_preview": (study.zip_analysis_preview, analysis_sql.ZIP_ANALYSIS_PREVIEW_SQL),
    "zip_correlations": (study.zip_correlations, analysis_sql.ZIP_CORRELATIONS_SQL),
    "zip_grade_counts": (study.zip_grade_counts, analysis_sql.ZIP_GRADE_COUNTS_SQL),
    "zip_coverage_gaps": (study.zip_coverage_gaps, analysis_sql.ZIP_COVERAGE_GAPS_SQL),
    "borough_analysis": (study.borough_analysis, analysis_sql.BOROUGH_ANALYSIS_SQL),
    "unknown_zips": (study.unknown_zips, analysis_sql.UNKNOWN_ZIPS_SQL),
    "zip_borough_conflicts": (study.zip_borough_conflicts, analysis_sql.ZIP_BOROUGH_CONFLICTS_SQL),
    "zip_monthly_analysis": (study.zip_monthly_analysis, analysis_sql.ZIP_MONTHLY_ANALYSIS_SQL),
    "cleaning_stage_counts": (study.cleaning_stage_counts, audit_sql.CLEANING_STAGE_COUNTS_SQL),
    "zip_model_features": (study.zip_model_features, model_sql.ZIP_MODEL_FEATURES_SQL),
    "zip_train_test_split": (study.zip_train_test_split, model_sql.ZIP_TRAIN_TEST_SPLIT_SQL),
    "roundtrip_clean_complaints_csv": (study.roundtrip_clean_complaints_csv, roundtrip_sql.ROUNDTRIP_CLEAN_COMPLAINTS_CSV_SQL),
    "roundtrip_clean_inspections_csv": (study.roundtrip_clean_inspections_csv, roundtrip_sql.ROUNDTRIP_CLEAN_INSPECTIONS_CSV_SQL),
    "stream_complaint_counts_by_zip": (study.stream_complaint_counts_by_zip, reference_sql.STREAM_COMPLAINT_COUNTS_BY_ZIP_SQL),
    "stream_monthly_complaint_counts": (study.stream_monthly_complaint_counts, reference_sql.STREAM_MONTHLY_COMPLAINT_COUNTS_SQL),
    "stream_clean_inspections": (study.stream_clean_inspections, reference_sql.STREAM_CLEAN_INSPECTIONS_SQL),
    "stream_zip_analysis": (study.stream_zip_analysis, reference_sql.STREAM_ZIP_ANALYSIS_SQL),
}

TABLES = ["complaint_lines", "inspection_lines", "zip_areas"]


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    made = write_tables(spark, str(tmp_path_factory.mktemp("odd-rows")))
    found = {"made": made, "sample": os.path.join(data_root, "sf0.001")}
    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        found["odd"] = odd
    return found


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("which", ["made", "sample", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folders, which, name):
    if which not in folders:
        pytest.skip("no odd-row sample folder")
    folder = folders[which]
    fn, sql = CASES[name]
    got = rows_of(fn(spark, folder).collect())
    want = rows_of(duck(folder).execute(sql).fetchall())
    assert got == want
