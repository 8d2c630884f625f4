"""Alerts, forecasts, regression and the risk model against plain computations."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
import pytest

from area_analytics import study
from area_analytics.operators.regression import least_squares
from area_analytics.plans import ingest, risk, surveillance
from area_analytics.plans.cleaned_files import CleanedFolders, analyse_cleaned, clean_exports
from tests.conftest import rows_of
from tests.odd_rows import complaint_values, inspection_values, write_tables

COMPLAINTS = "unique_key bigint, created_at timestamp, incident_zip string, latitude double, longitude double"


@pytest.fixture(scope="module")
def complaints():
    """Made-up complaints over two years: a busy ZIP, quiet ones, outbreaks, and rows that don't count."""
    rng = random.Random(8)
    days = lambda n: [dt.datetime(2020, 3, 4, 23, 59) + dt.timedelta(days=rng.randrange(700)) for _ in range(n)]
    rows = [(" 10036 ", day) for day in days(700)] + [("07030", day) for day in days(60)] + [("10001", dt.datetime(2022, 1, 20, 8))] * 4
    rows += [("07030", dt.datetime(2021, 5, 2, 1) + dt.timedelta(hours=i)) for i in range(30)] + [("N/A", days(1)[0]), (None, days(1)[0]), ("10002", None)]
    rows += [("10005", dt.datetime(2020, 3, 9))] * 5
    return [(i, day, zip_code, None, None) for i, (zip_code, day) in enumerate(rows)]


def typed(complaints):
    return [(int(z), day.date()) for _, day, z, _, _ in complaints if day and z and z.strip().isdigit()]


def test_alerts(spark, complaints):
    weekly = Counter((z, day - dt.timedelta(days=day.weekday())) for z, day in typed(complaints))
    first = min(week for _, week in weekly)
    expected = []
    for (z, week), n in weekly.items():
        baseline = sum(weekly[z, week - dt.timedelta(weeks=i)] for i in range(1, 9)) / 8
        if n >= 3 and n > baseline + 3 * math.sqrt(baseline) and week >= first + dt.timedelta(weeks=8):
            expected.append((z, week, n, baseline))
    assert len(expected) > 2
    assert rows_of(surveillance.outbreak_alerts(spark.createDataFrame(complaints, COMPLAINTS)).collect()) == rows_of(expected)


def test_forecast_rows_and_accuracy(spark, complaints):
    found = surveillance.complaint_forecast(spark.createDataFrame(complaints, COMPLAINTS)).collect()
    monthly = Counter((z, day.replace(day=1)) for z, day in typed(complaints))
    months = sorted({r.month for r in found})
    assert len(months) == 13 and months[-2] == max(month for _, month in monthly)
    assert {r.zip for r in found} == {z for z, month in monthly if month < months[0]} and len(found) == 13 * len({r.zip for r in found})
    assert all(r.complaints == (None if r.month == months[-1] else monthly[r.zip, r.month]) and r.forecast >= 0 for r in found)
    before = lambda r, i: monthly[r.zip, (r.month.replace(day=15) - dt.timedelta(days=round(30.44 * i))).replace(day=1)]
    known = [r for r in found if r.complaints is not None]
    assert sum((r.complaints - r.forecast) ** 2 for r in known) < sum((r.complaints - (before(r, 1) + before(r, 2) + before(r, 3)) / 3) ** 2 for r in known)


def test_forecast_ignores_its_own_and_later_months(spark, complaints):
    changed = [c for c in complaints if not (c[1] and c[1] >= dt.datetime(2021, 9, 1) and c[0] % 3 == 0 and c[1] < dt.datetime(2022, 1, 1))]
    one, other = (
        {(r.zip, r.month): r.forecast for r in surveillance.complaint_forecast(spark.createDataFrame(rows, COMPLAINTS)).collect()} for rows in (complaints, changed)
    )
    same = [key for key in one if key[1] <= dt.date(2021, 9, 1)]
    assert same and all(one[key] == other[key] for key in same)
    assert one != other


def test_no_complaints(spark):
    none = spark.createDataFrame([], COMPLAINTS)
    assert surveillance.outbreak_alerts(none).count() == 0 and surveillance.complaint_forecast(none).count() == 0


def test_regression_equals_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40, 2)) * [1, 1e4] + [1e6, 3]
    y = 5 + x @ [2, -0.01] + rng.normal(size=40)
    rows = spark.createDataFrame([(float(a), float(b), float(c)) for a, (b, c) in zip(y, x, strict=True)] + [(1.0, None, 2.0)], "y double, a double, b double")
    found = {r.term: r for r in least_squares(rows, "y", ["a", "b"]).collect()}
    design = np.column_stack([np.ones(40), x])
    beta, rest, *_ = np.linalg.lstsq(design, y, rcond=None)
    errors = np.sqrt(rest[0] / 37) * np.linalg.norm(np.linalg.inv(np.linalg.qr(design)[1]), axis=1)
    for term, b, e in zip(["intercept", "a", "b"], beta, errors, strict=True):
        assert tuple(found[term])[1:] == pytest.approx((b, e, b / e), rel=1e-5)


@pytest.mark.parametrize("rows", [[], [(1.0, 2.0, 3.0)] * 3, [(float(i), 5.0, float(i * i)) for i in range(9)], [(float(i % 4), float(i), 2.0 * i + 1) for i in range(9)]])
def test_regression_without_an_answer(spark, rows):
    found = least_squares(spark.createDataFrame(rows, "y double, a double, b double"), "y", ["a", "b"])
    assert [tuple(r)[1:] for r in found.collect()] == [(None, None, None)] * 3


def test_regression_of_an_exact_fit(spark):
    rows = spark.createDataFrame([(3.0 * i + 1, float(i)) for i in range(9)], "y double, a double")
    (_, b0, e0, t0), (_, b1, e1, t1) = map(tuple, least_squares(rows, "y", ["a"]).collect())
    assert (b0, b1) == pytest.approx((1, 3)) and (e0, t0, e1, t1) == (0, None, 0, None)


def test_zip_regression_counts_restaurants(spark, tmp_path):
    found = study.complaint_regression(spark, write_tables(spark, str(tmp_path)))
    assert [r.term for r in found.collect()] == ["intercept", "restaurants", "average_score", "critical_percentage"]


def test_risk_ranks_inspections_and_never_looks_ahead(spark, scratch):
    rng = random.Random(6)
    rows, line = [], 0
    for restaurant in range(300):
        bad = rng.random()
        for _ in range(rng.randint(1, 9)):
            line += 1
            date = dt.date(2020, 1, 1) + dt.timedelta(days=rng.randrange(1400))
            score = rng.randint(18, 40) if rng.random() < bad else rng.randint(0, 17)
            rows.append((line, restaurant, None, None, f"1000{restaurant % 5}", None, date, "04L", "Critical", score, "A", None, None, None))
    rows += [(9000, None, None, None, None, None, None, None, None, 5, None, None, None, None), rows[0]]
    complaints = spark.createDataFrame([(1, dt.datetime(2021, 1, 1), "10001", None, None)], COMPLAINTS)
    forecast = lambda rows, name: {
        (r.restaurant_id, r.inspection_date): r
        for r in risk.inspection_risk_forecast(spark.createDataFrame(rows, ingest.INSPECTION_SCHEMA), complaints, f"{scratch}/{name}").collect()
    }
    found = forecast(rows, "model")
    latest = max(r[6] for r in rows if r[6])
    assert found.keys() == {(r[1], r[6]) for r in rows if r[6] and (latest - r[6]).days < 365}
    high, low = ([r.probability for r in found.values() if r.label == label] for label in (1.0, 0.0))
    assert sum((a > b) + (a == b) / 2 for a in high for b in low) / (len(high) * len(low)) > 0.6
    changed_on = latest - dt.timedelta(days=150)
    changed = [r[:9] + (40 - r[9],) + r[10:] if r[6] and r[6] >= changed_on else r for r in rows]
    other = forecast(changed, "changed")
    assert all(found[key].probability == pytest.approx(other[key].probability) for key in found if key[1] <= changed_on)
    assert any(found[key].probability != pytest.approx(other[key].probability) for key in found if key[1] > changed_on)


def test_risk_without_anything_to_learn(spark, scratch):
    row = (1, 1, None, None, None, None, dt.date(2020, 1, 1), None, None, 20, None, None, None, None)
    none = spark.createDataFrame([], COMPLAINTS)
    found = risk.inspection_risk_forecast(spark.createDataFrame([row], ingest.INSPECTION_SCHEMA), none, f"{scratch}/model")
    assert [tuple(r)[2:] for r in found.collect()] == [(1.0, 0.5)]
    assert risk.inspection_risk_forecast(spark.createDataFrame([], ingest.INSPECTION_SCHEMA), none, f"{scratch}/none").count() == 0


def test_study_from_text_files_alone(spark, scratch):
    """Lines end in LF, CR or CRLF, over several files; the second stage sees cleaned files only."""
    for name, values in (("complaints", complaint_values()), ("inspections", inspection_values())):
        lines = spark.createDataFrame([(v.removesuffix("\r"),) for v in values], "value string")
        lines.coalesce(1).write.text(f"{scratch}/{name}/lf", lineSep="\n")
        lines.coalesce(1).write.text(f"{scratch}/{name}/crlf", lineSep="\r\n")
    exports = [f"{scratch}/{name}/*" for name in ("complaints", "inspections")]
    cleaned = CleanedFolders(f"{scratch}/clean-complaints", f"{scratch}/clean-inspections")
    clean_exports(spark, *exports, cleaned)
    found = analyse_cleaned(spark, cleaned, f"{scratch}/report")
    expected = study.zip_analysis(spark, write_tables(spark, f"{scratch}/tables"))
    assert found.count() > 0 and rows_of(found.collect()) == rows_of(expected.collect())
    assert spark.read.text(f"{scratch}/report").count() == 4
