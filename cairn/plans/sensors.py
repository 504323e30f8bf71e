"""Reports on trackers and weather sensors: visits to closed routes and silent sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.dates import parse_ymd_date, utc_day
from cairn.session import table_path


def closed_route_visits(climbers: DataFrame, guides: DataFrame, closures: DataFrame) -> DataFrame:
    """Who had tracker readings on a route on a day on which it was closed.

    Closures last through their end date, or for good without a real one. Readings are
    matched before anything is shuffled, so only those on closed routes move.
    """
    closed = closures.select(F.col("RouteId").alias("closed_id"), parse_ymd_date("StartDate").alias("start"),
                             parse_ymd_date("EndDate").alias("end")).where("start <= coalesce(end, start)")

    def readings(kind: str, rows: DataFrame, person: str) -> DataFrame:
        seen = rows.where("timestamp IS NOT NULL").select(
            F.lit(kind).alias("person_kind"), F.col(person).alias("person_id"), "route_id", utc_day("timestamp").alias("day"),
            "timestamp", "reading_id")
        during = F.expr("route_id = closed_id AND day >= start AND (end IS NULL OR day <= end)")
        return seen.join(closed, during, "left_semi").dropDuplicates(["reading_id"])

    return readings("climber", climbers, "climber_id").unionByName(readings("guide", guides, "guide_id")).groupBy(
        "person_kind", "person_id", "route_id", "day").agg(
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"), F.count("*").alias("readings"))


def sensor_outages(weather: DataFrame, hours: float = 3) -> DataFrame:
    """Spans of more than ``hours`` without a reading of a sensor.

    A sensor that is still silent has no ``back_at``; its silence lasts until the newest
    reading of the table.
    """
    timed = weather.where("timestamp IS NOT NULL").select("sensor_id", F.col("timestamp").alias("last_seen"))
    back = F.lead("last_seen").over(Window.partitionBy("sensor_id").orderBy("last_seen"))
    until = F.coalesce("back_at", timed.agg(F.max("last_seen")).scalar())
    silent = (F.unix_micros(until) - F.unix_micros("last_seen")) / 3_600_000_000
    return timed.withColumn("back_at", back).withColumn("hours_silent", silent).where(F.col("hours_silent") > hours)


def closed_route_visits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return closed_route_visits(*(spark.read.parquet(table_path(tables_dir, name))
                                 for name in ("climber_telemetry", "guide_telemetry", "route_closures")))


def sensor_outages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor_outages(spark.read.parquet(table_path(tables_dir, "sensor_weather")))
