"""Classifier, split and approximate profiles, checked by held-out accuracy, exact
recomputation and brute force rather than fixed outputs."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from area_analytics import study
from area_analytics.operators import ml
from area_analytics.plans import model


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def analysis_table(spark, folder):
    return model.materialise(study.zip_analysis(spark, folder))


def test_split_is_the_seeded_hash_and_ignores_partitioning(spark, analysis_table):
    flags = {r.zip: r.is_train for r in model.zip_train_test_split(analysis_table).collect()}
    brute = {z: hashlib.md5(f"42:{z}".encode()).hexdigest()[:4] < "b333" for z in flags}
    assert flags == brute
    shuffled = model.zip_train_test_split(analysis_table.repartition(7, "row_count"))
    assert {r.zip: r.is_train for r in shuffled.collect()} == flags
    assert 0.5 < sum(flags.values()) / len(flags) < 0.9


def test_classifier_beats_the_majority_label(spark, analysis_table, scratch):
    pred = model.zip_grade_classifier(analysis_table, f"{scratch}/model")
    rows = pred.collect()
    test_zips = {r.zip for r in model.zip_train_test_split(analysis_table).collect() if not r.is_train}
    assert {r.zip for r in rows} == test_zips
    assert {r.prediction for r in rows} <= {1.0, 2.0, 3.0}
    accuracy = sum(r.label == r.prediction for r in rows) / len(rows)
    majority = Counter(r.label for r in rows).most_common(1)[0][1] / len(rows)
    assert accuracy >= majority
    assert os.path.isdir(f"{scratch}/model")


def test_predictions_follow_the_fitted_probabilities(spark, analysis_table):
    fitted, test = model.fit_zip_classifier(analysis_table)
    scored = ml.predict(fitted, test).select("probability", "prediction").collect()
    for r in scored:
        probs = list(r.probability)
        assert abs(sum(probs) - 1.0) < 1e-9
        assert probs.index(max(probs)) == int(r.prediction)


def test_no_leak_classifier_uses_the_same_split(spark, analysis_table):
    leaky = {r.zip for r in model.zip_grade_classifier(analysis_table).collect()}
    clean = model.zip_grade_classifier(analysis_table, features=model.NO_LEAK_FEATURES).collect()
    assert {r.zip for r in clean} == leaky
    assert {r.prediction for r in clean} <= {1.0, 2.0, 3.0}


def test_study_report_rows(spark, analysis_table):
    report = {r.position: (r.metric, r.value) for r in model.study_report(analysis_table).collect()}
    assert [report[p][0] for p in (1, 2, 3, 4)] == model.REPORT_METRICS
    assert 0.0 <= report[1][1] <= 1.0
    from area_analytics.plans.analysis import zip_correlations

    corr = {r.y: r.r for r in zip_correlations(analysis_table).collect()}
    assert report[2][1] == pytest.approx(corr["critical_percentage"])
    assert report[3][1] == pytest.approx(corr["average_score"])
    assert report[4][1] == pytest.approx(corr["zip_grade"])


def test_approx_distinct_zips_within_five_percent(spark, folder):
    exact = study.complaint_counts_by_zip(spark, folder).filter(F.col("zip").isNotNull()).count()
    estimate = study.approx_complaint_distinct_zips(spark, folder).first().n_estimate
    assert abs(estimate - exact) <= 0.05 * exact


def test_approx_top_zips_within_tolerance(spark, folder):
    exact = {r.zip: r.row_count for r in study.complaint_counts_by_zip(spark, folder).collect() if r.zip is not None}
    total = sum(exact.values())
    approx = study.approx_top_complaint_zips(spark, folder).collect()
    assert [r.rank for r in approx] == list(range(1, len(approx) + 1))
    for r in approx:
        assert abs(r.est_count - exact[r.zip]) <= 0.01 * total
    tenth = sorted(exact.values(), reverse=True)[9]
    must = {z for z, n in exact.items() if n > tenth + 0.02 * total}
    assert must <= {r.zip for r in approx}


def test_approx_median_rank_within_one_percent(spark, folder):
    from area_analytics.plans.inspections import typed_scores

    scores = {}
    for r in typed_scores(study.enrich_inspections(spark, folder)).collect():
        if r.score is not None:
            scores.setdefault(r.zip, []).append(r.score)
    medians = {r.zip: r.median_score for r in study.approx_median_score_by_zip(spark, folder).collect()}
    assert set(medians) == set(scores)
    for z, values in scores.items():
        values.sort()
        n = len(values)
        # Ranks (1-based) that the reported value occupies, ties counted at every rank.
        ranks = [i + 1 for i, v in enumerate(values) if v == medians[z]]
        assert ranks, z
        assert min(abs(k - 0.5 * n) for k in ranks) <= max(0.01 * n, 1)
