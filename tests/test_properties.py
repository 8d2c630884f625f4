"""Properties that hold for any input: tokenising agrees with a brute-force split on random
lines, dedup is idempotent, counts add up, and the split ignores partitioning."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from area_analytics import study
from area_analytics.functions.tokens import split_fields, token, token_count
from area_analytics.plans import complaints, inspections, model
from area_analytics.sources.tables import StudyTables
from tests.test_tokens import java_split

# Random lines over an alphabet rich in separators, quotes, blanks and non-ASCII text.
LINES = st.lists(st.text(alphabet=',", \r\tAb1éß中', max_size=30), min_size=1, max_size=40)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=LINES)
def test_tokenising_matches_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(token_count("v").alias("n"), split_fields("v").alias("t"), token("v", 0).alias("first"), token("v", -1).alias("last")).collect()
    for v, r in zip(values, got):
        want = java_split(v)
        assert r.n == len(want) and r.t == want
        if want:
            assert r.first == want[0] and r.last == want[-1]


def _sample(spark, data_root, name="sf0.001"):
    return StudyTables(spark, os.path.join(data_root, name))


def test_dedup_is_idempotent_and_copies_add_up(spark, data_root):
    t = _sample(spark, data_root)
    clean = complaints.clean_complaints(t.complaint_lines)
    kept = complaints.kept_complaint_lines(t.complaint_lines).count()
    assert clean.agg(F.sum("copies")).first()[0] == kept
    again = complaints.clean_complaints(t.complaint_lines)
    assert clean.count() == again.select(*complaints.COMPLAINT_FIELDS).distinct().count()
    enriched = inspections.enrich_inspections(t.inspection_lines)
    assert enriched.count() == enriched.distinct().count()
    assert enriched.count() <= inspections.clean_inspections(t.inspection_lines).count()


def test_profiles_add_up(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    enriched_rows = study.enrich_inspections(spark, folder).count()
    for report in (study.inspection_borough_counts, study.inspection_critical_counts, study.inspection_grade_counts):
        assert report(spark, folder).agg(F.sum("n")).first()[0] == enriched_rows
    clean_rows = study.clean_complaints(spark, folder).count()
    assert study.complaint_counts_by_zip(spark, folder).agg(F.sum("row_count")).first()[0] == clean_rows
    assert study.complaint_borough_counts(spark, folder).agg(F.sum("n")).first()[0] == clean_rows
    raw = _sample(spark, data_root).complaint_lines.count()
    assert study.complaint_line_widths(spark, folder).agg(F.sum("lines")).first()[0] == raw
    kept = complaints.kept_complaint_lines(_sample(spark, data_root).complaint_lines).count()
    assert study.complaint_rejects(spark, folder).count() + kept == raw


def test_stage_counts_never_grow(spark, data_root):
    counts = {r.stage: r.n for r in study.cleaning_stage_counts(spark, os.path.join(data_root, "sf0.001")).collect()}
    assert counts["complaint_raw"] >= counts["complaint_kept"] >= counts["complaint_clean"]
    assert counts["inspection_raw"] >= counts["inspection_valid"] >= counts["inspection_clean"] >= counts["inspection_enriched"]


def test_split_is_disjoint_complete_and_stable(spark, data_root):
    analysis = study.zip_analysis(spark, os.path.join(data_root, "sf0.001"))
    flags = model.zip_train_test_split(analysis)
    base = {r.zip: r.is_train for r in flags.collect()}
    assert len(base) == analysis.count()
    spread = {r.zip: r.is_train for r in model.zip_train_test_split(analysis.repartition(5)).collect()}
    assert spread == base
