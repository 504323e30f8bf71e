"""Run-event operators: rule matching, status transitions and failure streaks.

Transitions and streaks need each run's predecessor within its flow. A flow
may hold a large share of all events, so neither uses one window per flow.
Transitions work through ranges of time. Streaks are windowed per (flow, UTC day):
only the first run of a day looks back to the flow's previous non-empty day,
taken from a small per-day summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.functions.dates import utc_day
from cairn.functions.json import json_string
from cairn.operators.lookup import bounded_broadcast
from cairn.operators.ordered import in_order, stretch, with_latest

RULE_SCHEMA = "automation string, event_types array<string>, flow string, action string, targets array<string>, enabled boolean"
RUN_STATUS = {"FlowRunSuccess": "success", "FlowRunError": "error"}


def with_flow(events: DataFrame, event_col: str = "event", path: str = "$.data.flow", alias: str = "flow") -> DataFrame:
    return events.withColumn(alias, json_string(event_col, path))


def match_events(events: DataFrame, rules: DataFrame, type_col: str = "type", flow_col: str = "flow") -> DataFrame:
    """One row per event and action of every enabled rule it matches.

    A rule names event types, a flow and one action with one or more targets.
    The rule table is small and checked before it is broadcast.
    """
    expanded = (rules.where("enabled")
                .select("automation", F.explode("event_types").alias("_type"), F.col("flow").alias("_flow"),
                        "action", F.explode("targets").alias("target")))
    small = bounded_broadcast(expanded)
    cond = (events[type_col] == small["_type"]) & (events[flow_col] == small["_flow"])
    return events.join(small, cond, "inner").drop("_type", "_flow")


def flow_runs(events: DataFrame, type_col: str = "type", event_col: str = "event") -> DataFrame:
    """Run events (success or error) with a known flow and their status, without their bodies.

    Repeat deliveries are not removed here: ``previous_status`` and
    ``failure_streaks`` drop them after their one shuffle by (flow, day), where
    the copies of an event (identical rows) meet anyway.
    """
    status = F.when(F.col(type_col) == "FlowRunSuccess", "success").when(F.col(type_col) == "FlowRunError", "error")
    return (with_flow(events, event_col).withColumn("status", status).drop(event_col)
            .where(F.col("status").isNotNull() & F.col("flow").isNotNull()))


def _day_slices(runs: DataFrame, key: str, ts_col: str, dedup: bool = True) -> DataFrame:
    """Runs hash-partitioned by (key, UTC day), repeat deliveries removed.

    The slice window, the per-day summary and the de-duplication all need
    rows clustered by (key, day), so they share this one shuffle.
    """
    sliced = runs.withColumn("_day", utc_day(ts_col)).repartition(key, "_day")
    return sliced.distinct() if dedup else sliced


def previous_status(runs: DataFrame, key: str, ts_col: str, id_col: str, status_col: str,
                    out_col: str = "previous_status") -> DataFrame:
    """Adds the status of the run just before each run of its key (by ts, then id); repeat deliveries are removed.

    Runs are worked through in ranges of time, so even one very busy day of a flow is shared by several tasks.
    """
    order = [ts_col, id_col]
    parts = in_order(runs, [key], order)
    repeats = parts.withColumn("_before", F.lag(id_col).over(stretch([key], order)))
    return with_latest(repeats, [key], order, F.col(status_col), out_col).where(
        F.col("_before").isNull() | (F.col("_before") != F.col(id_col))).drop("_before", "part")


def run_transitions(runs: DataFrame, key: str = "flow", ts_col: str = "ts", id_col: str = "event_id",
                    status_col: str = "status") -> DataFrame:
    """Labels each run against the one before it in its flow.

    success after success ``still_ok``; success after error or first ``recovered``;
    error after error ``still_failing``; error after success or first ``newly_failing``.
    """
    prev = previous_status(runs, key, ts_col, id_col, status_col)
    label = (F.when((F.col(status_col) == "success") & (F.col("previous_status") == "success"), "still_ok")
             .when(F.col(status_col) == "success", "recovered")
             .when(F.col("previous_status") == "error", "still_failing")
             .otherwise("newly_failing"))
    return prev.withColumn("transition", label)


def failure_streaks(runs: DataFrame, key: str = "flow", ts_col: str = "ts", id_col: str = "event_id",
                    status_col: str = "status") -> DataFrame:
    """One row per maximal run of consecutive errors in a flow, with the success that ended it.

    A run's streak number is the count of successes before it in its flow; the
    count is a running sum per (flow, day) plus the successes of earlier days,
    which come from a small per-day summary. The success that ends streak s is
    the success whose running count is s + 1.
    """
    sliced = _day_slices(runs, key, ts_col).withColumn("_ok", (F.col(status_col) == "success").cast("long"))
    order = [F.col(ts_col), F.col(id_col)]
    w_slice = Window.partitionBy(key, "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = sliced.withColumn("_cum_local", F.sum("_ok").over(w_slice))
    per_day = sliced.groupBy(key, "_day").agg(F.sum("_ok").alias("_day_ok"))
    w_days = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.withColumn("_offset", F.coalesce(F.sum("_day_ok").over(w_days), F.lit(0)))
    numbered = (local.join(offsets.select(key, "_day", "_offset"), [key, "_day"], "left")
                .withColumn("_cum", F.col("_cum_local") + F.col("_offset")))
    errors = numbered.where(F.col(status_col) == "error")
    streaks = errors.groupBy(key, "_cum").agg(
        F.min_by(id_col, F.struct(*order)).alias("first_event_id"),
        F.max_by(id_col, F.struct(*order)).alias("last_event_id"),
        F.min(ts_col).alias("started_at"),
        F.max(ts_col).alias("ended_at"),
        F.count(F.lit(1)).alias("failed_runs"))
    successes = numbered.where(F.col(status_col) == "success").select(
        key, (F.col("_cum") - 1).alias("_cum"), F.col(id_col).alias("recovered_by_event_id"))
    return (streaks.join(successes, [key, "_cum"], "left")
            .select(key, "first_event_id", "last_event_id", "started_at", "ended_at",
                    F.col("failed_runs").cast("bigint"), "recovered_by_event_id"))


def default_rules(spark) -> DataFrame:
    """The automations of the platform, all enabled: which run events start which actions."""
    rows = [
        ("downstreams", ["FlowRunSuccess"], "extract-load", "run_flow", ["transform-demo"], True),
        ("run_transform", ["FlowRunSuccess"], "extract-load", "run_flow", ["transform"], True),
        ("transform-demo", ["FlowRunSuccess"], "transform", "run_flow", ["metrics", "llm"], True),
        ("notifications", ["FlowRunSuccess", "FlowRunError"], "transform-demo", "notify", ["transform-demo"], True),
    ]
    return spark.createDataFrame(rows, RULE_SCHEMA)
