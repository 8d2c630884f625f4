"""Reports per restaurant against plain loops over made-up inspection rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from area_analytics.plans import ingest, restaurants
from tests.conftest import rows_of

WAITING = dt.date(1900, 1, 1)
COLUMNS = ingest.INSPECTION_SCHEMA.fieldNames()


def made_up_rows(seed=5, n=900):
    """Few restaurants and days, so that inspections repeat, with nulls in every column."""
    rng = random.Random(seed)
    day = lambda: rng.choice([None, WAITING, *(dt.date(2020, 1, 1) + dt.timedelta(days=rng.randrange(900)) for _ in range(12))])
    rows = []
    for i in range(n):
        rows.append(
            {
                "line_id": i, "restaurant_id": rng.choice([None, *range(40)]), "name": rng.choice([None, "Café", "Bar"]), "boro": rng.choice(["Queens", None]),
                "zipcode": rng.choice(["10036", "", None]), "cuisine": rng.choice(["Pizza", None]), "inspection_date": day(),
                "violation_code": rng.choice([None, "04L", "08A", "10F", "4l"]), "critical_flag": "Critical", "score": rng.choice([None, -1, 0, 13, 14, 17, 18, 28, 40]),
                "grade": rng.choice([None, "A", "B", "C", "P", "Z", "a"]), "record_date": day(), "latitude": None, "longitude": None,
            }
        )
    return rows + [dict(rows[3], line_id=n), dict(rows[3], line_id=n + 1)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def typed(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in rows], ingest.INSPECTION_SCHEMA).repartition(4)


def by_restaurant(rows):
    found = {}
    for r in rows:
        if r["restaurant_id"] is not None:
            found.setdefault(r["restaurant_id"], []).append(r)
    return found


def scores_by_date(rows):
    scores = {}
    for r in rows:
        if r["inspection_date"] and r["score"] is not None and r["score"] >= 0:
            scores[r["inspection_date"]] = max(scores.get(r["inspection_date"], 0), r["score"])
    return sorted(scores.items())


def test_register(typed, rows):
    expected = []
    for restaurant, own in by_restaurant(rows).items():
        about = max(own, key=lambda r: (r["record_date"] or dt.date.min, r["line_id"]))
        held = [r for r in own if r["inspection_date"] not in (None, WAITING)]
        last = max((r["inspection_date"] for r in held), default=None)
        there = [r for r in held if r["inspection_date"] == last]
        score = max((r["score"] for r in there if r["score"] is not None and r["score"] >= 0), default=None)
        codes = sorted({r["violation_code"] for r in there} - {None})
        graded = max((r["inspection_date"] for r in held if r["grade"] in ("A", "B", "C")), default=None)
        grade = max((r["grade"] for r in held if r["inspection_date"] == graded and r["grade"] in ("A", "B", "C")), default=None)
        expected.append((restaurant, *(about[c] for c in ("name", "boro", "zipcode", "cuisine")), last, score, codes, grade, graded))
    assert rows_of(restaurants.restaurant_register(typed).collect()) == rows_of(expected)


def test_recurrence(typed, rows):
    counts = {}
    for own in by_restaurant(rows).values():
        codes = {}
        for r in own:
            if r["inspection_date"] not in (None, WAITING):
                codes.setdefault(r["inspection_date"], set()).add(r["violation_code"])
        dates = sorted(codes)
        for i, date in enumerate(dates):
            following = codes[dates[i + 1]] if i + 1 < len(dates) else None
            for code in codes[date] - {None}:
                cited = counts.setdefault(code, [0, 0, 0])
                cited[0] += 1
                cited[1] += following is not None
                cited[2] += following is not None and code in following
    expected = [(code, a, b, c, c / b if b else None) for code, (a, b, c) in counts.items()]
    assert rows_of(restaurants.violation_recurrence(typed).collect()) == rows_of(expected)


def test_time_to_high_score(typed, rows):
    followed = []
    for own in by_restaurant(rows).values():
        scores = scores_by_date(own)
        for i, (start, score) in enumerate(scores):
            high = [date for date, later in scores[i + 1 :] if later > 17]
            end = high[0] if high else scores[-1][0]
            followed.append((1.0 if score < 14 else 2.0 if score < 28 else 3.0, (end - start).days, bool(high)))
    expected = []
    for grade in (1.0, 2.0, 3.0):
        surviving = 1.0
        for days in sorted({d for g, d, event in followed if g == grade and event}):
            at_risk = sum(g == grade and d >= days for g, d, _ in followed)
            events = sum(g == grade and d == days and event for g, d, event in followed)
            surviving *= 1 - events / at_risk
            expected.append((grade, days, at_risk, events, surviving))
    assert rows_of(restaurants.time_to_high_score(typed).collect()) == rows_of(expected)


def test_no_inspections(typed):
    none = typed.limit(0)
    for report in (restaurants.restaurant_register, restaurants.violation_recurrence, restaurants.time_to_high_score):
        assert report(none).count() == 0
