"""Leads, clusters and inspection effects against comparing all pairs of positions."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from area_analytics.operators import nearby
from area_analytics.operators.components import connected_components
from area_analytics.operators.nearby import nearest, within_distance
from area_analytics.plans import incidents, ingest
from area_analytics.workspace import stored
from tests.conftest import rows_of
from tests.test_restaurants import scores_by_date

COMPLAINTS = "unique_key bigint, created_at timestamp, incident_zip string, latitude double, longitude double"
PLACES = "place_id bigint, near_latitude double, near_longitude double"


def apart(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(h)))


def valid(lat, lon):
    return lat is not None and lon is not None and lat != 0 and lon != 0 and abs(lat) <= 90 and abs(lon) <= 180


def town(rng):
    return round(40.7 + rng.uniform(-0.004, 0.004), 4), round(-73.9 + rng.uniform(-0.004, 0.004), 4)


ODD_PLACES = [(None, -73.9), (0.0, -73.9), (91.0, 20.0), (40.7, 181.0)]
FAR_PLACES = [(89.999, 10.0), (-89.99, -170.0), (12.0, 179.9995), (12.0, -179.9995), (-40.7, 106.1)]


def test_nearest_anywhere_on_the_globe(spark):
    rng = random.Random(1)
    places = [(i, *town(rng)) for i in range(60)] + [(100, 12.0, 179.999), (101, 89.99, -170.0), (7, 12.0, 179.999)]
    positions = [town(rng) for _ in range(60)] + FAR_PLACES
    found = nearest(spark.createDataFrame(sorted(set(positions)), "latitude double, longitude double"), spark.createDataFrame(places, PLACES))
    expected = []
    for position in sorted(set(positions)):
        distance = min(apart(position, place[1:]) for place in places)
        expected.append((*position, min(p[0] for p in places if apart(position, p[1:]) <= distance + 1e-9), distance))
    assert [r[:3] for r in sorted(map(tuple, found.collect()))] == [r[:3] for r in expected]
    assert [r[3] for r in sorted(map(tuple, found.collect()))] == pytest.approx([r[3] for r in expected], rel=1e-9, abs=1e-5)


def test_within_distance_across_the_date_line(spark):
    left = spark.createDataFrame([(12.0, 179.9999), (12.0, -179.9999), (89.9999, 0.0)], "latitude double, longitude double")
    right = left.toDF("near_latitude", "near_longitude")
    found = within_distance(left, right, 30).count()
    assert found == 5


def made_up(seed):
    rng = random.Random(seed)
    start = dt.datetime(2021, 3, 1)
    complaints = []
    for key in range(500):
        when = start + dt.timedelta(hours=rng.randrange(24 * 400), minutes=rng.randrange(60)) if key % 25 else None
        complaints.append((key, when, "10036", *(rng.choice(ODD_PLACES + FAR_PLACES) if key % 11 == 0 else town(rng))))
    # Many complaints about one address, one period after the other.
    complaints += [(1000 + i, start + dt.timedelta(hours=36 * i), None, 40.7001, -73.9001) for i in range(40)]
    inspections = []
    for i in range(250):
        lat, lon = rng.choice(ODD_PLACES) if i % 17 == 0 else town(rng)
        date = (start + dt.timedelta(days=rng.randrange(400))).date() if i % 13 else None
        inspections.append((i, rng.choice([None, *range(30)]), None, None, None, None, date, None, None, rng.choice([None, -1, 3, 17, 18, 30]), None, None, lat, lon))
    return complaints, inspections


@pytest.fixture(scope="module")
def tables(spark):
    complaints, inspections = made_up(4)
    return complaints, inspections, spark.createDataFrame(complaints, COMPLAINTS).repartition(3), spark.createDataFrame(inspections, ingest.INSPECTION_SCHEMA)


def restaurants_of(inspections):
    places, history = {}, {}
    for row in inspections:
        if row[1] is not None:
            history.setdefault(row[1], []).append({"inspection_date": row[6], "score": row[9]})
            if valid(*row[12:]):
                places.setdefault(row[1], set()).add(row[12:])
    return places, {restaurant: scores_by_date(rows) for restaurant, rows in history.items()}


def test_leads(tables):
    complaints, inspections, complaint_table, typed = tables
    places, history = restaurants_of(inspections)
    expected = []
    for key, created, _, *position in complaints:
        if valid(*position):
            distance, restaurant = min((round(min(apart(position, p) for p in own), 6), r) for r, own in places.items())
            past = [x for x in history[restaurant] if created and x[0] <= created.date()]
            expected.append((key, restaurant, distance, *(past[-1] if past else (None, None))))
    found = [(r[0], r[1], round(r[2], 6), *r[3:]) for r in incidents.trace_complaints(complaint_table, typed).collect()]
    assert [r[:2] + r[3:] for r in sorted(found)] == [r[:2] + r[3:] for r in sorted(expected)]
    assert [r[2] for r in sorted(found)] == pytest.approx([r[2] for r in sorted(expected)], abs=1e-4)


def test_clusters(tables):
    complaints, _, complaint_table, _ = tables
    rows = [c for c in complaints if c[1] and valid(*c[3:])]
    root = {c[0]: c[0] for c in rows}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    for i, a in enumerate(rows):
        for b in rows[:i]:
            if abs(a[1] - b[1]) <= dt.timedelta(hours=72) and apart(a[3:], b[3:]) <= 200:
                one, other = sorted((find(a[0]), find(b[0])))
                root[other] = one
    names = [find(c[0]) for c in rows]
    expected = [(c[0], name, names.count(name)) for c, name in zip(rows, names, strict=True)]
    assert max(n for *_, n in expected) > 40
    assert rows_of(incidents.complaint_clusters(complaint_table).collect()) == rows_of(expected)


def test_effect(tables):
    complaints, inspections, complaint_table, typed = tables
    places, history = restaurants_of(inspections)
    rows = [(c[1].date(), c[3:]) for c in complaints if c[1] and valid(*c[3:])]
    first, last = min(rows)[0], max(rows)[0]
    held, near = {}, {}
    for restaurant, own in places.items():
        around = [day for day, position in rows if any(apart(position, p) <= 100 for p in own)]
        for date, score in history[restaurant]:
            if date - dt.timedelta(days=91) >= first and date + dt.timedelta(days=90) <= last:
                high = int(score > 17)
                held[high] = held.get(high, 0) + 1
                for day in around:
                    near[high, (day - date).days // 7] = near.get((high, (day - date).days // 7), 0) + 1
    expected = [(high, week, n, near.get((high, week), 0), near.get((high, week), 0) / n) for high, n in held.items() for week in range(-13, 13)]
    assert sum(row[3] for row in expected) > 20
    assert rows_of(incidents.inspection_effect(complaint_table, typed).collect()) == rows_of(expected)


def test_nothing_given(tables):
    _, _, complaints, typed = tables
    assert incidents.trace_complaints(complaints, typed.limit(0)).count() == 0
    assert incidents.complaint_clusters(complaints.limit(0)).count() == 0
    assert incidents.inspection_effect(complaints.limit(0), typed).count() == 0


def crowd(n, seed):
    """``n`` different positions that lie within 100 m of each other."""
    rng = random.Random(seed)
    return [(40.7 + i * 1e-7, -73.9 + rng.uniform(-0.0004, 0.0004)) for i in range(n)]


def test_crowded_complaints_give_few_links(spark, monkeypatch):
    counted = []

    def components(links):
        counted.append(links.count())
        return connected_components(links)

    monkeypatch.setattr(incidents, "connected_components", components)
    rows = [(key, dt.datetime(2021, 3, 1 + 2 * (key % 2), 12), None, *position) for key, position in enumerate(crowd(300, 5))]
    clusters = incidents.complaint_clusters(spark.createDataFrame(rows, COMPLAINTS)).collect()
    assert rows_of(clusters) == rows_of([(key, 0, 300) for key in range(300)])
    assert counted[0] < 100


def test_crowded_places_are_not_sorted(spark, monkeypatch):
    plans = []

    def recorded(df, *name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, *name)

    monkeypatch.setattr(nearby, "stored", recorded)
    places = spark.createDataFrame([(i, *position) for i, position in enumerate(crowd(300, 6))], PLACES)
    found = nearest(places.select(F.col("near_latitude").alias("latitude"), F.col("near_longitude").alias("longitude")), places)
    assert found.where("distance_m = 0").count() == 300
    assert not [plan for plan in plans if "SortAggregate" in plan]


def most_rows_shuffled(node):
    """The rows written by the largest shuffle of an executed plan."""
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return most_rows_shuffled(node.executedPlan())
    if kind.endswith("QueryStageExec"):
        return most_rows_shuffled(node.plan())
    written = node.metrics().get("shuffleRecordsWritten")
    children = [node.children().apply(i) for i in range(node.children().size())]
    return max([written.get().value() if written.isDefined() else 0, *map(most_rows_shuffled, children)])


def test_crowded_complaints_are_counted_as_they_meet(spark):
    start = dt.datetime(2021, 1, 1)
    rows = [(key, start + dt.timedelta(days=key), None, *position) for key, position in enumerate(crowd(400, 7))]
    # Each restaurant has two positions, near the same complaints.
    held = [
        (i, i // 2, None, None, None, None, dt.date(2021, 7, 1), None, None, 20, None, None, *position) for i, position in enumerate(crowd(200, 8))
    ]
    effect = incidents.inspection_effect(spark.createDataFrame(rows, COMPLAINTS), spark.createDataFrame(held, ingest.INSPECTION_SCHEMA))
    assert rows_of(effect.collect()) == rows_of([(1, week, 100, 700, 7.0) for week in range(-13, 13)])
    assert most_rows_shuffled(effect._jdf.queryExecution().executedPlan()) < 10_000
