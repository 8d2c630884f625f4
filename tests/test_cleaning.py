"""Hand-checked expectations of the cleaning and scorecard rules on made-up lines."""

from __future__ import annotations

import pytest

from area_analytics.plans import analysis, complaints, inspections
from tests.conftest import line_table
from tests.odd_rows import COMPLAINT_HEADER, complaint_line, inspection_line


def test_complaint_merging_and_copies(spark):
    lines = line_table(
        spark,
        [
            COMPLAINT_HEADER,
            complaint_line(1),
            complaint_line(2),  # differs only in the key: same five fields
            complaint_line(1),  # exact repeat
            complaint_line(3, lat="", lon=""),  # no location: 28 tokens
            complaint_line(4, descriptor='"a, b"'),  # 40 tokens
            "",
            "U starts like a header",
        ],
    )
    clean = complaints.clean_complaints(lines).collect()
    assert len(clean) == 1 and clean[0].copies == 3
    counts = complaints.complaint_counts_by_zip(complaints.clean_complaints(lines)).collect()
    assert [(r.zip, r.row_count) for r in counts] == [(10036, 1)]
    reasons = sorted(r.reason for r in complaints.complaint_rejects(lines).collect())
    assert reasons == ["empty", "header", "header", "width", "width"]


def test_inspection_validation(spark):
    lines = line_table(
        spark,
        [
            inspection_line(name='"Cafe, Inc"'),
            inspection_line(boro="BRONX"),
            inspection_line(zip_code="N/A"),
            inspection_line(critical="critical"),
            inspection_line(score="-1"),
            inspection_line(grade="AC"),
            "1,2,3,4,5,6,7,8,9,10,11,12,13",
            inspection_line(desc='"warm, wet, open"', grade="AB"),
        ],
    )
    reasons = [r.reason for r in inspections.inspection_rejects(lines).orderBy("line_id").collect()]
    assert reasons == ["borough", "borough", "zip", "critical", "score", "grade", "short"]
    kept = inspections.clean_inspections(lines).collect()
    assert len(kept) == 1 and kept[0].grade == "AB" and kept[0].critical == "Critical"


def test_enrichment_merges_ungraded_rows(spark):
    lines = line_table(spark, [inspection_line(grade=g) for g in ("N", "Z", "", "P")] + [inspection_line(lon="")])
    rows = inspections.enrich_inspections(lines).collect()
    assert sorted(r.grade for r in rows) == ["A", "N", "P"]
    assert any(r.longitude == "" for r in rows)


@pytest.mark.parametrize(
    "scores,expected",
    [
        (["10", "", "15"], 12.5),
        (["13", "14", "14"], 13.67),
        (["27", "28", "29", "28"], 28.0),
    ],
)
def test_mean_scores(spark, scores, expected):
    lines = line_table(spark, [inspection_line(score=s, date=f"05/{10 + i}/2020") for i, s in enumerate(scores)])
    card = analysis.zip_scorecard(inspections.enrich_inspections(lines)).collect()
    assert [r.average_score for r in card] == [expected]


def test_grades_use_the_rounded_mean(spark):
    # 199 scores of 14 and one of 13: the mean 13.995 rounds half-up to 14.00, grade 2.
    rows = [("", "1", f"day {i}", "Critical", "13" if i == 0 else "14", "A", "", "", 0) for i in range(200)]
    enriched = spark.createDataFrame(
        rows,
        "borough string, zip string, inspected string, critical string, score string, grade string, "
        "latitude string, longitude string, high_score int",
    )
    card = analysis.zip_scorecard(enriched).first()
    assert (card.average_score, card.zip_grade) == (14.0, 2.0)


def test_percent_critical_keeps_null_flags_in_the_denominator(spark):
    lines = line_table(
        spark,
        [
            inspection_line(critical="Critical", score="10", desc="a"),
            inspection_line(critical="Critical", score="", desc="b"),
            inspection_line(critical="", score="15", desc="c"),
        ],
    )
    card = analysis.zip_scorecard(inspections.enrich_inspections(lines)).first()
    assert (card.average_score, card.critical_percentage) == (12.5, 66.67)


def test_join_drops_one_sided_and_null_zips(spark):
    counts = spark.createDataFrame([(1, 5), (2, 3), (None, 7)], "zip int, row_count bigint")
    card = spark.createDataFrame([(2, 10.0, 1.0, 50.0), (3, 20.0, 2.0, 0.0), (None, 30.0, 3.0, 1.0)], "zip int, average_score double, zip_grade double, critical_percentage double")
    assert [r.zip for r in analysis.zip_analysis(counts, card).collect()] == [2]


def test_correlation_edge_cases(spark):
    line = spark.createDataFrame([(1, 2.0, 5.0), (2, 4.0, 5.0), (3, 6.0, 5.0)], "row_count bigint, y double, c double")
    r = {x.y: x.r for x in analysis.zip_correlations(line, ys=("y", "c")).collect()}
    assert r["y"] == pytest.approx(1.0) and r["c"] is None
