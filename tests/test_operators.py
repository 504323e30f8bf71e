"""Edge cases of the operators on small tables built here, including odd rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cairn.functions.dates import parse_ymd_date, utc_day
from cairn.functions.lists import parse_id_list
from cairn.functions.names import snake_case
from cairn.functions.text import summarize_text
from cairn.operators import quality as Q
from cairn.operators.aggregates import period_counts
from cairn.operators.events import failure_streaks, run_transitions
from cairn.operators.lookup import lookup_array
from cairn.operators.ranking import sample_per_group
from cairn.operators.tables import clean, normalize_names
from cairn.plans import films as P
from cairn.plans.purchases import union_purchases
from cairn.session import fresh_dir
from cairn.sources.files import read_csv
from cairn.sources.tables import write_time_partitioned

FILM_COLUMNS = "id bigint, title string, original_title string, original_language string, overview string, " \
               "release_date string, popularity double, genre_ids string"


def film(id_, title="T", original_title="T", lang="en", overview="x", release="2001-01-01", pop=1.0, genres="[1]"):
    return (id_, title, original_title, lang, overview, release, pop, genres)


def test_parse_id_list(spark):
    texts = [None, "", "[]", "[1,,1]", "[1 2]", "[-5, 1.5]", "[99999999999999999999,3]", "[13, 41]", "  "]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(parse_id_list("t")).collect()]
    assert got == [None, None, [], [1, 1], [12], [5, 15], [3], [13, 41], []]


def test_parse_ymd_date(spark):
    texts = ["2026-2-20", "2020-02-30", "junk", "1882-01-01", " 2019-03-07 ", "2019", "2019-03-07 10:00",
             "31.12.1999", None, "", "2019-3-7\t"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(parse_ymd_date("t")).collect()]
    assert got == [dt.date(2026, 2, 20), None, None, dt.date(1882, 1, 1), dt.date(2019, 3, 7), None, None, None,
                   None, None, dt.date(2019, 3, 7)]


@pytest.mark.parametrize("max_keys", [200_000, 0])
def test_lookup_array_map_and_join_paths(spark, max_keys):
    dim = spark.createDataFrame([(1, "a"), (2, "c"), (2, "b"), (None, "z")], "id bigint, name string")
    df = spark.createDataFrame([(0, [2, 9, 1, 1]), (1, None), (2, []), (3, [None, 1])], "k int, ids array<bigint>")
    got = {r.k: r.names for r in lookup_array(df, "ids", dim, "id", "name", "names", max_keys).collect()}
    assert got == {0: ["b", "c", None, "a", "a"], 1: [], 2: [], 3: [None, "a"]}


def test_snake_case_and_collisions(spark):
    assert [snake_case(n) for n in ["Route ID", "routeId", "ClimberId", "route_id", "Start date", "UnitPrice"]] == \
        ["route_id", "route_id", "climber_id", "route_id", "start_date", "unit_price"]
    with pytest.raises(ValueError):
        normalize_names(spark.createDataFrame([(1, 2)], "`Route ID` int, route_id int"))


def test_genre_counts_titles_once_and_ties_by_name(spark):
    genres = spark.createDataFrame([(1, "Drama"), (2, "Comedy")], "id bigint, name string")
    films = spark.createDataFrame([
        film(1, original_title="Same", genres="[1]"), film(2, original_title="Same", genres="[1]"),
        film(3, original_title="Other", genres="[2]"), film(4, original_title="Fourth", genres="[1, 2]"),
    ], FILM_COLUMNS)
    ranked = P.genres_by_decade(P.map_genres(films, genres)).collect()
    assert [(r.genre_name, r.film_count, r.genre_rank) for r in ranked] == [("Comedy", 2, 1), ("Drama", 2, 2)]
    top = P.top_genre_by_decade(P.genres_by_decade(P.map_genres(films, genres))).collect()
    assert [(r.decade, r.genre_name) for r in top] == [(2000, "Comedy")]


def test_top_popular_films_century_edges(spark):
    years = [1899, 1900, 1999, 2000, 2025, 2026]
    films = spark.createDataFrame([film(i, title=str(y), release=f"{y}-06-01", pop=float(i))
                                   for i, y in enumerate(years)], FILM_COLUMNS)
    got = {(r.title, r.century) for r in P.top_popular_films(films).collect()}
    assert got == {("1900", "20th"), ("1999", "20th"), ("2000", "21st"), ("2025", "21st")}


def test_top_popular_films_keeps_ten_with_null_popularity_last(spark):
    rows = [film(i, title=f"f{i}", release="1950-01-01", pop=None if i < 3 else float(i % 4)) for i in range(15)]
    got = P.top_popular_films(spark.createDataFrame(rows, FILM_COLUMNS)).collect()
    assert [r.film_rank for r in got] == list(range(1, 11))
    assert all(r.title not in ("f0", "f1", "f2") for r in got)


def test_language_counts_unknown_code_and_repeated_id(spark):
    langs = spark.createDataFrame([("en", "English"), ("uk", "English"), ("fr", "French")], "alpha2 string, english string")
    films = spark.createDataFrame([film(1, lang="en"), film(1, lang="en"), film(2, lang="uk"), film(3, lang="zz"),
                                   film(4, lang=None), film(5, lang="EN")], FILM_COLUMNS)
    assert [tuple(r) for r in P.language_counts(films, langs).collect()] == [("English", 2)]


def test_summarize_text_edges():
    assert summarize_text(None) is None
    assert summarize_text("") == ""
    assert summarize_text("...!!") == ""
    assert summarize_text("A b. C d! E f?") == "A b. C d!"
    assert summarize_text("One sentence only") == "One sentence only"
    text = "Rare words here. Climbing ropes climbing. Other text. Climbing again ropes."
    assert summarize_text(text) == "Climbing ropes climbing. Climbing again ropes."


def test_themes_sample_caps_at_one_hundred(spark):
    rows = [film(i, title=f"t{i:03d}", overview=f"Story number {i}. Mountains and rivers.", release="1990-05-05")
            for i in range(101)] + [film(500, release="2001-01-01", overview="Only one.")]
    got = {r.decade: r for r in P.themes_by_decade(spark.createDataFrame(rows, FILM_COLUMNS)).collect()}
    assert got[1990].num_films == 100 and got[2000].num_films == 1
    assert all(r.decade_themes_summary is not None for r in got.values())
    evolution = P.theme_evolution(P.themes_by_decade(spark.createDataFrame(rows[:1], FILM_COLUMNS))).collect()
    assert len(evolution) == 1 and evolution[0][0] is not None


def test_sample_is_split_invariant(spark):
    df = spark.createDataFrame([(i % 3, i, f"n{i % 17}") for i in range(600)] + [(0, 1, "n1")] * 5,
                               "g int, id int, name string")
    one = sorted(tuple(r) for r in sample_per_group(df, ["g"], 50, 7).collect())
    other = sorted(tuple(r) for r in sample_per_group(df.repartition(7, "id"), ["g"], 50, 7).collect())
    assert one == other and len(one) == 150


def test_union_keeps_cross_channel_equal_rows(spark):
    ts = dt.datetime(2025, 1, 1)
    store = spark.createDataFrame([("a", ts, "0", None, "P", 1, 1.0)] * 2,
                                  "Id string, Timestamp timestamp, StoreId string, ClimberId string, "
                                  "ProductCode string, Quantity bigint, UnitPrice double")
    web = spark.createDataFrame([("a", ts, None, "P", 1, 1.0)],
                                "Id string, Timestamp timestamp, ClimberId string, ProductCode string, "
                                "Quantity bigint, UnitPrice double")
    vendor = spark.createDataFrame([("a", ts, None, "P", 1, 1.0)],
                                   "Id string, Timestamp timestamp, VendorId string, ProductCode string, "
                                   "Quantity bigint, UnitPrice double")
    got = union_purchases(clean(store), clean(web), clean(vendor)).collect()
    assert len(got) == 3
    assert clean(clean(store)).count() == 1


def test_checks_on_empty_table(spark):
    empty = spark.createDataFrame([], "x string, n int")
    got = {(r.check_name, r.column_name): r.passed for r in Q.run_checks(
        empty, [Q.not_null("x"), Q.not_empty("x"), Q.less_than_or_equal("n", 1), Q.count_greater_than(0)], "t").collect()}
    assert got == {("not_null", "x"): True, ("not_empty", "x"): True, ("less_than_or_equal", "n"): True,
                   ("count_greater_than", None): False}


def test_checks_fail_when_violated(spark):
    df = spark.createDataFrame([(None, 2), ("", None), ("a", 1)], "x string, n int")
    got = {(r.check_name, r.column_name): (r.observed, r.passed) for r in Q.run_checks(
        df, [Q.not_null("x"), Q.not_empty("x"), Q.less_than_or_equal("n", 1), Q.count_equal(3)], "t").collect()}
    assert got == {("not_null", "x"): (1, False), ("not_empty", "x"): (2, False),
                   ("less_than_or_equal", "n"): (1, False), ("count_equal", None): (3, True)}


def test_period_counts_totals_agree(spark):
    dates = [dt.date(1990 + i % 30, 1 + i % 12, 1 + i % 28) for i in range(200)]
    counts = period_counts(spark.createDataFrame([(d,) for d in dates], "d date"), "d").collect()
    totals = {}
    for r in counts:
        totals[r.type] = totals.get(r.type, 0) + r["count"]
    assert totals == {"year": 200, "decade": 200, "month": 200}


def _runs(spark, rows):
    return spark.createDataFrame(rows, "event_id bigint, flow string, ts timestamp, status string")


def test_transitions_sequence(spark):
    base = dt.datetime(2025, 1, 1)
    rows = [(i, "f", base + dt.timedelta(days=i), s) for i, s in enumerate(["error", "error", "success", "success"])]
    got = [r.transition for r in run_transitions(_runs(spark, rows)).orderBy("ts").collect()]
    assert got == ["newly_failing", "still_failing", "recovered", "still_ok"]


def _brute_force(rows):
    labels, streaks = {}, []
    by_flow = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        by_flow.setdefault(r[1], []).append(r)
    for flow, runs in by_flow.items():
        prev, current = None, None
        for event_id, _, ts, status in runs:
            labels[event_id] = (prev, {("success", "success"): "still_ok", ("success", "error"): "recovered",
                                       ("success", None): "recovered", ("error", "error"): "still_failing"}
                                .get((status, prev), "newly_failing"))
            if status == "error":
                if current is None:
                    current = [flow, event_id, event_id, ts, ts, 0, None]
                    streaks.append(current)
                current[2], current[4], current[5] = event_id, ts, current[5] + 1
            elif current is not None:
                current[6], current = event_id, None
            prev = status
    return labels, sorted(tuple(s) for s in streaks)


def test_transitions_and_streaks_match_brute_force_across_days(spark):
    rnd = random.Random(5)
    base = dt.datetime(2025, 3, 1)
    rows = []
    for i in range(400):
        flow = "hot" if rnd.random() < 0.7 else rnd.choice(["a", "b"])
        ts = base + dt.timedelta(hours=rnd.randint(0, 24 * 20))
        rows.append((i, flow, ts, rnd.choice(["success", "error", "error"])))
    rows.append((1000, "hot", rows[0][2], "success"))
    labels, streaks = _brute_force(rows)
    df = _runs(spark, rows).repartition(5)
    got = {r.event_id: (r.previous_status, r.transition) for r in run_transitions(df).collect()}
    assert got == labels
    got_streaks = sorted(tuple(r) for r in failure_streaks(df).collect())
    assert got_streaks == streaks


def test_csv_keeps_null_and_empty_apart(spark, tmp_path):
    path = str(tmp_path / "sheet.csv")
    # A made-up sheet with a quoted comma, a doubled quote, a newline, padding and an empty string.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('a,b\n1,\n2,""\n3,"x, ""y""\nz"\n4,  padded \n')
    got = [tuple(r) for r in read_csv(spark, path, "a int, b string").orderBy("a").collect()]
    assert got == [(1, None), (2, ""), (3, 'x, "y"\nz'), (4, "  padded ")]


def test_day_rewrite_keeps_other_days(spark):
    path = fresh_dir(spark, "days")
    t = dt.datetime
    first = spark.createDataFrame([(1, t(2025, 1, 1, 5)), (2, t(2025, 1, 2, 5)), (3, None)], "id int, ts timestamp")
    write_time_partitioned(first, path, "ts")
    second = spark.createDataFrame([(4, t(2025, 1, 2, 9))], "id int, ts timestamp")
    got = sorted(r.id for r in write_time_partitioned(second, path, "ts").collect())
    assert got == [1, 3, 4]


def test_utc_day_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 23, 30),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        local = spark.createDataFrame([("2025-01-01T23:30:00Z",)], "s string").select(
            utc_day(F.to_timestamp("s")).alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert local == dt.date(2025, 1, 1)
    assert df.select(utc_day("ts")).first()[0] == dt.date(2025, 1, 1)


def test_store_checked_reports_without_removing_rows(spark, caplog):
    path = fresh_dir(spark, "checked")
    df = spark.createDataFrame([(None,), ("a",), ("a",)], "x string")
    with caplog.at_level("WARNING", logger="cairn.checks"):
        stored = Q.store_checked(df, path, [Q.not_null("x"), Q.count_greater_than(0)], "t")
    assert sorted(r.x or "" for r in stored.collect()) == ["", "a", "a"]
    checks = {r.check_name: (r.observed, r.passed) for r in spark.read.parquet(f"{path}_checks").collect()}
    assert checks == {"not_null": (1, False), "count_greater_than": (3, True)}
    assert "not_null" in caplog.text
