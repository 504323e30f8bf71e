"""Platform run events: automation triggers, per-flow status transitions,
failure streaks and daily status counts.

``flow`` is the string at ``data.flow`` of an event's JSON body (NULL when the
body is NULL, malformed or lacks it). Events delivered twice share an
``event_id`` and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.dates import utc_day
from cairn.operators.events import default_rules, failure_streaks, flow_runs, match_events, run_transitions, with_flow
from cairn.session import table_path

TRIGGER_COLUMNS = ["event_id", "ts", "automation", "action", "target"]
TRANSITION_COLUMNS = ["event_id", "flow", "ts", "status", "previous_status", "transition"]


def read_flow_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "flow_runs"))


def downstream_triggers(events: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """One row per distinct event and the action each matching automation rule starts."""
    read = with_flow(events).select("event_id", "ts", "type", "flow")
    matched = match_events(read, rules if rules is not None else default_rules(events.sparkSession))
    return matched.select(*TRIGGER_COLUMNS).dropDuplicates(["event_id", "automation", "action", "target"])


def run_status_transitions(events: DataFrame) -> DataFrame:
    """Each success or error run labelled against the previous run of its flow."""
    return run_transitions(flow_runs(events)).select(*TRANSITION_COLUMNS)


def run_failure_streaks(events: DataFrame) -> DataFrame:
    """Each maximal streak of failed runs per flow and the success that ended it."""
    return failure_streaks(flow_runs(events))


def flow_run_daily_status(events: DataFrame) -> DataFrame:
    """Distinct events per UTC day, flow (NULL is a group) and type."""
    return (with_flow(events).groupBy(utc_day("ts").alias("day"), "flow", "type")
            .agg(F.count_distinct("event_id").cast("bigint").alias("events")))


def downstream_triggers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return downstream_triggers(read_flow_runs(spark, tables_dir))


def run_status_transitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_status_transitions(read_flow_runs(spark, tables_dir))


def run_failure_streaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_failure_streaks(read_flow_runs(spark, tables_dir))


def flow_run_daily_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flow_run_daily_status(read_flow_runs(spark, tables_dir))
