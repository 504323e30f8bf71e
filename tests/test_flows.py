"""How flows record their runs, and what a caller's model is asked."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cairn.operators.summarize import summarize_all, summarize_groups
from cairn.functions.json import json_string
from cairn.plans import chain, feedback, lake, runs
from cairn.session import fresh_dir


def test_failed_load_closes_the_gate_despite_an_older_success(spark):
    folder = fresh_dir(spark, "gate")
    events = f"{folder}/events"
    lake.record_run(spark, events, "extract-load")
    assert lake.latest_run_succeeded(spark, events, "extract-load")
    with pytest.raises(Exception):
        lake.film_extract_load(spark, f"{folder}/none.parquet", f"{folder}/none.parquet", f"{folder}/none.parquet",
                               f"{folder}/store", events)
    assert [r.type for r in spark.read.parquet(events).orderBy("ts").collect()] == ["FlowRunSuccess", "FlowRunError"]
    assert not lake.latest_run_succeeded(spark, events, "extract-load")


def test_model_gets_each_prompt_and_the_texts_in_order(spark):
    def echo(texts: pd.Series) -> pd.Series:
        return "<" + texts + ">"

    rows = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (2, 3, "c")], "k int, at int, text string")
    groups = summarize_groups(rows, ["k"], "text", ["at"], "summary", "n", model=echo, prompt="group:", row_prompt="row:")
    assert {r.k: (r.summary, r.n) for r in groups.collect()} == {1: ("<group:<row:a>; <row:b>>", 2), 2: ("<group:<row:c>>", 1)}
    assert summarize_all(rows, "text", ["at"], "summary", model=echo, prompt="all:").first().summary == "<all:a b c>"


def test_feedback_counts_shuffle_no_comments(spark):
    rows = spark.createDataFrame(
        [("f1", "store", "s", "2024-01-02 00:00:00", 5, "good"), ("f1", "store", "s", "2024-01-02 00:00:00", 5, "good"),
         ("f2", "store", "s", "2024-01-02 00:00:00", 9, " "), ("f3", "store", "s", "2024-01-02 00:00:00", None, None)],
        "feedback_id string, source string, store_id string, timestamp string, rating int, comment string",
    ).withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    for report in (feedback.feedback_by_month(rows), feedback.store_feedback_ratings(rows)):
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert not [line for line in plan.splitlines() if "Exchange" in line and "comment#" in line]
    assert feedback.feedback_by_month(rows).drop("month").collect() == [("store", 3, 1, 1)]


def test_only_the_newest_load_decides_what_starts(spark):
    ledger = f"{fresh_dir(spark, 'chain-of-test')}/ledger"
    assert chain.newest_success(spark, ledger, chain.LOAD) is None
    chain.run_recorded(spark, ledger, chain.LOAD, lambda: 7)
    assert chain.newest_success(spark, ledger, chain.LOAD) == 1
    chain.run_recorded(spark, ledger, chain.TRANSFORM, lambda: 5, started_by=1)
    chain.run_recorded(spark, ledger, chain.LOAD, lambda: 1 // 0)
    assert chain.newest_success(spark, ledger, chain.LOAD) is None
    assert [tuple(r)[:5] for r in chain.read_ledger(spark, ledger).orderBy("run_no").collect()] == [
        (1, "extract-load", "FlowRunSuccess", None, 7), (2, "transform-demo", "FlowRunSuccess", 1, 5),
        (3, "extract-load", "FlowRunError", None, None)]


def test_a_load_without_its_sources_fails_and_starts_nothing(spark):
    folder = fresh_dir(spark, "empty-lake")
    chain.load_and_transform(spark, f"{folder}/lake", f"{folder}/closures.csv", f"{folder}/store", f"{folder}/ledger")
    assert [(r.flow, r.type) for r in chain.read_ledger(spark, f"{folder}/ledger").collect()] == [("extract-load", "FlowRunError")]


def test_sheets_become_tables_with_their_own_columns(spark):
    rows = spark.createDataFrame([("r1", "routes", "Ridge", 1.5, None), ("w1", "warehouses", "North", None, 9), ("x", "other", None, None, None)],
                                 "id string, sheet string, name string, length_km double, capacity long")
    tables = lake.split_sheets(rows, fresh_dir(spark, "sheets"), {"routes": ["id", "length_km"], "warehouses": ["id", "capacity"], "guides": ["id"]})
    assert {name: [tuple(r) for r in df.collect()] for name, df in tables.items()} == {
        "routes": [("r1", 1.5)], "warehouses": [("w1", 9)], "guides": []}


def test_closure_reasons_may_hold_line_breaks(spark):
    path = f"{fresh_dir(spark, 'closures')}.csv"
    sheet = 'RouteId,StartDate,EndDate,Reason\nRT-1,2025-7-1,,"rock\nfall, ""north"" side"\n'
    spark.createDataFrame([(sheet,)], "value string").coalesce(1).write.text(path)
    row, = lake.route_closure_rows(spark, path).collect()
    assert (row.route_id, str(row.start_date), row.end_date, row.reason) == ("RT-1", "2025-07-01", None, 'rock\nfall, "north" side')


def test_only_whole_json_bodies_name_a_flow(spark):
    # Bodies damaged on purpose.
    body = '{"data":{"flow":"x"}}'
    bodies = [body, f"{body} ", f"{body}] junk", f"{body} ]", f"{body},1", body[:-1], body.replace('"', "'"), "", None]
    rows = spark.createDataFrame([(b,) for b in bodies], "event string")
    assert [r[0] for r in rows.select(json_string("event", "$.data.flow")).collect()] == ["x", "x", *[None] * 7]


def test_event_bodies_are_not_shuffled(spark):
    events = spark.createDataFrame([], "event_id long, ts timestamp, type string, event string")
    for report in (runs.downstream_triggers(events), runs.run_failure_streaks(events)):
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert not [line for line in plan.splitlines() if "Exchange" in line and "event#" in line]
        assert "Exchange" in plan
