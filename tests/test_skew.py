"""Hot groups: one ZIP holding a third of all lines and one line repeated on another third.
Results must stay whole and exact; the partial aggregates absorb the hot groups."""

from __future__ import annotations

import datetime as dt

import pytest

from area_analytics import study
from area_analytics.plans import analysis_sql, audit_sql, complaints_sql, inspections_sql
from tests.conftest import LINE_COLUMNS, rows_of
from tests.odd_rows import complaint_line, inspection_line
from tests.test_reference_sql import duck


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    # Made-up exports: 900 complaint lines, 300 in ZIP 10036, 300 copies of one line.
    folder = str(tmp_path_factory.mktemp("skewed"))
    hot_copy = complaint_line(1, zip_code="11201", borough="BROOKLYN")
    values = []
    for i in range(900):
        if i % 3 == 0:
            values.append(complaint_line(1000 + i, created=f"0{1 + i % 9}/1{i % 10}/2020 0{i % 10}:00:00 AM"))
        elif i % 3 == 1:
            values.append(hot_copy)
        else:
            values.append(complaint_line(2000 + i, zip_code=str(10001 + i % 40), created=f"03/0{1 + i % 9}/2021 11:{i % 60:02d}:00 PM"))
    c_rows = [(i + 1, f"export_{i % 4}.csv", i + 1, v, dt.datetime(2021, 5, 1)) for i, v in enumerate(values)]
    spark.createDataFrame(c_rows, LINE_COLUMNS).write.parquet(f"{folder}/complaint_lines.parquet")
    inspections = [
        inspection_line(zip_code="10036" if i % 3 else str(10001 + i % 40), score=str(i % 40), date=f"0{1 + i % 9}/1{i % 10}/2022")
        for i in range(900)
    ]
    i_rows = [(i + 1, "inspections.csv", i + 1, v, dt.datetime(2024, 1, 3)) for i, v in enumerate(inspections)]
    spark.createDataFrame(i_rows, LINE_COLUMNS).write.parquet(f"{folder}/inspection_lines.parquet")
    spark.createDataFrame([(10036, "Manhattan", "Hot")], "zip int, borough string, area_name string").write.parquet(
        f"{folder}/zip_areas.parquet"
    )
    return folder


@pytest.mark.parametrize(
    "fn,sql",
    [
        (study.clean_complaints, complaints_sql.CLEAN_COMPLAINTS_SQL),
        (study.complaint_counts_by_zip, complaints_sql.COMPLAINT_COUNTS_BY_ZIP_SQL),
        (study.enrich_inspections, inspections_sql.ENRICH_INSPECTIONS_SQL),
        (study.zip_analysis, analysis_sql.ZIP_ANALYSIS_SQL),
        (study.cleaning_stage_counts, audit_sql.CLEANING_STAGE_COUNTS_SQL),
        (study.unknown_zips, analysis_sql.UNKNOWN_ZIPS_SQL),
    ],
)
def test_hot_groups_keep_exact_results(spark, skewed, fn, sql):
    assert rows_of(fn(spark, skewed).collect()) == rows_of(duck(skewed).execute(sql).fetchall())


def test_hot_copy_is_one_tuple_with_all_its_copies(spark, skewed):
    clean = {r.zip: r for r in study.clean_complaints(spark, skewed).collect() if r.zip == "11201"}
    assert clean["11201"].copies == 300


def test_approximate_top_zips_on_hot_groups(spark, skewed):
    exact = {r.zip: r.row_count for r in study.complaint_counts_by_zip(spark, skewed).collect() if r.zip is not None}
    top = study.approx_top_complaint_zips(spark, skewed).collect()
    assert top[0].zip == max(exact, key=lambda z: (exact[z], -z))
    for r in top:
        assert r.est_count == exact[r.zip]
