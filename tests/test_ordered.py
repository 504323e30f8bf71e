"""Calculations along an order when keys lie in many ranges, against plain Python."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cairn.operators.ordered import in_order, split_keys, with_latest, with_running_total
from cairn.plans import climbs, runs

START = dt.datetime(2025, 3, 1, 22, tzinfo=dt.timezone.utc)


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Small tables in as many ranges as a large one would have."""
    held = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "13"}
    before = {k: spark.conf.get(k) for k in held}
    for k, v in held.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_values_are_carried_over_ranges(spark):
    rng = random.Random(1)
    rows = [(rng.choice("aaaaaaab"), i, rng.choice([None, None, i])) for i in range(300)]
    parts = in_order(spark.createDataFrame(rows, "k string, at long, v long"), ["k"], ["at"])
    assert split_keys(parts, ["k"]).where("k = 'a'").count() > 5
    latest = {(r.k, r.at): r.seen for r in with_latest(parts, ["k"], ["at"], F.col("v"), "seen").collect()}
    total = {(r.k, r.at): r.so_far for r in with_running_total(parts, ["k"], ["at"], F.lit(2), "so_far").collect()}
    for k, at, _ in rows:
        earlier = [(i, v) for key, i, v in rows if key == k and i < at]
        assert latest[k, at] == max((v for _, v in earlier if v is not None), default=None)
        assert total[k, at] == 2 * len(earlier)


def plain_trips(rows):
    trips, kept = [], sorted({(c, r, t, i): a for i, t, c, r, a in rows if t and r}.items(), key=lambda x: x[0])
    for (climber, route, at, _), height in kept:
        height = None if height is None or height != height or height < -500 else height
        trip = trips[-1] if trips else None
        if not trip or trip[:2] != [climber, route] or at - trip[3] > dt.timedelta(hours=2):
            trip = [climber, route, at, at, 0, None, 0.0, None]
            trips.append(trip)
        trip[3], trip[4] = at, trip[4] + 1
        if height is not None:
            trip[5] = height if trip[5] is None else max(trip[5], height)
            trip[6] += max(0.0, height - trip[7]) if trip[7] is not None else 0.0
            trip[7] = height
    return sorted(tuple(t[:7]) for t in trips)


def test_trips_of_a_busy_climber_cross_ranges(spark):
    rng = random.Random(2)
    rows, at = [], START
    for i in range(900):
        at += dt.timedelta(minutes=rng.choice([0, 5, 5, 5, 5, 5, 5, 5, 120, 121]))
        climber = "busy" if rng.random() < 0.8 else rng.choice(["a", "b"])
        rows.append((i, at, climber, rng.choice(["r1", "r1", "r1", "r2"]), rng.choice([None, float("nan"), -9999.0, float(i % 70), 50.0])))
    rows += rows[::7] + [(1000, None, "a", "r1", 1.0), (1001, START, "a", None, 1.0)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "reading_id long, timestamp timestamp, climber_id string, route_id string, altitude_m double")
    got = sorted((r.climber_id, r.route_id, r.started_at.astimezone(dt.timezone.utc), r.ended_at.astimezone(dt.timezone.utc),
                  r.readings, r.top_m, r.ascent_m) for r in climbs.climbing_trips(table).collect())
    assert got == plain_trips(rows)
    assert climbs.climbing_trips(table.limit(0)).collect() == []


def test_latest_reports_cross_ranges(spark):
    rng = random.Random(3)

    def time():
        return START + dt.timedelta(minutes=rng.randrange(0, 4000, 60))

    reports = [(i, time(), rng.choice(["r1", "r1", "r2"]), rng.choice(["rain", "snow", None]), float(i), -float(i)) for i in range(40)]
    readings = [(i, time(), rng.choice(["x", "y"]), rng.choice(["r1", "r1", "r1", "r2", "r3"])) for i in range(600)]
    got = climbs.climber_weather_exposure(
        spark.createDataFrame(readings + readings[:50], "reading_id long, timestamp timestamp, climber_id string, route_id string"),
        spark.createDataFrame(reports + reports[:5], "reading_id long, timestamp timestamp, route_id string, condition string, "
                                                     "wind_kmh double, temperature_c double"))
    want = {}
    for _, at, climber, route in readings:
        near = [r for r in reports if r[2] == route and at - dt.timedelta(hours=2) <= r[1] <= at]
        report = max(near, key=lambda r: (r[1], r[0]), default=None)
        key = climber, route, at.date(), (report[3] or "unknown") if report else "no report"
        n, wind, cold = want.get(key, (0, None, None))
        want[key] = (n + 1, max(wind or 0.0, report[4]), min(cold or 0.0, report[5])) if report else (n + 1, None, None)
    assert {(r.climber_id, r.route_id, r.day, r.condition): (r.readings, r.max_wind_kmh, r.min_temperature_c)
            for r in got.collect()} == want


def test_run_labels_of_one_busy_day(spark):
    rng = random.Random(4)
    kinds = {"FlowRunSuccess": "success", "FlowRunError": "error"}
    events = [(i, START + dt.timedelta(seconds=rng.randrange(600)), rng.choice([*kinds, "FlowRunStart"]),
               '{"data":{"flow":"%s"}}' % rng.choice(["load"] * 9 + ["other"])) for i in range(800)]
    table = spark.createDataFrame(events + events[::5], "event_id long, ts timestamp, type string, event string")
    got = {r.event_id: (r.status, r.previous_status) for r in runs.run_status_transitions(table).collect()}
    want, last = {}, {}
    for i, _, kind, body in sorted(events, key=lambda e: (e[1], e[0])):
        if kind in kinds:
            want[i] = kinds[kind], last.get(body)
            last[body] = kinds[kind]
    assert got == want
