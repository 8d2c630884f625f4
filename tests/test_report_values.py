"""The report's values, recomputed by hand, and the order of sorted results."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from area_analytics import study
from area_analytics.operators import ml
from area_analytics.plans import model
from area_analytics.sources import sinks

ANALYSIS = "zip int, row_count bigint, average_score double, zip_grade double, critical_percentage double"


def test_accuracy_is_the_share_of_equal_labels(spark):
    rows = [(1.0, 1.0), (2.0, 1.0), (3.0, 3.0), (3.0, 2.0), (1.0, 1.0)]
    assert ml.accuracy(spark.createDataFrame(rows, "label double, prediction double")).first().accuracy == pytest.approx(0.6)


def test_first_report_line_is_the_held_out_accuracy(spark, data_root):
    table = model.materialise(study.zip_analysis(spark, os.path.join(data_root, "sf0.01")))
    fitted = model.fit_zip_classifier(table)
    held_out = model.classify(*fitted).collect()
    share = sum(r.label == r.prediction for r in held_out) / len(held_out)
    report = {r.position: r for r in model.study_report(table, fitted).collect()}
    assert (report[1].metric, report[1].value) == ("accuracy", pytest.approx(share))


def test_report_survives_without_a_zip_to_train_on(spark):
    held_out = [z for z in range(10001, 10100) if not spark.range(1).select(ml.is_train(F.lit(z))).first()[0]][:3]
    rows = [(z, 10 * i, 12.0 + i * i, 1.0 + i % 2, 50.0 - i) for i, z in enumerate(held_out)]
    for table in (spark.createDataFrame(rows, ANALYSIS), spark.createDataFrame([], ANALYSIS)):
        report = {r.metric: r.value for r in model.study_report(table).collect()}
        assert list(report) and report["accuracy"] is None and len(report) == 4


def test_printed_report_holds_names_and_values_in_order(spark, scratch):
    rows = [(2, "pearson_average_score", -0.25), (1, "accuracy", 0.875), (3, "pearson_zip_grade", None)]
    sinks.write_report(spark.createDataFrame(rows, "position int, metric string, value double"), f"{scratch}/report")
    (part,) = glob.glob(f"{scratch}/report/part-*")
    with open(part, encoding="utf-8") as file:
        assert file.read().splitlines() == ["accuracy: 0.875", "pearson_average_score: -0.25", "pearson_zip_grade: null"]


def test_scorecard_comes_in_zip_order_with_the_null_zip_first(spark, data_root):
    zips = [r.zip for r in study.zip_scorecard(spark, os.path.join(data_root, "sf0.01")).collect()]
    assert len(zips) > 10 and zips == sorted(zips, key=lambda z: (z is not None, z or 0))
