"""Reports on climbs: trips made of tracker readings, and the weather that climbers met."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.dates import utc_day
from cairn.operators.ordered import in_order, split_keys, stretch, with_latest
from cairn.session import fresh_dir, table_path
from cairn.sources.tables import materialize

LOWEST_M = -500.0  # a lower altitude is a sensor fault
_KEYS = ["climber_id", "route_id"]


def _later_than(hours: float, time: Column, before: Column) -> Column:
    return F.unix_micros(time) - F.unix_micros(before) > int(hours * 3_600_000_000)


def _rise(height: Column, before: Column) -> Column:
    return F.coalesce(F.greatest(height - before, F.lit(0.0)), F.lit(0.0))


def climbing_trips(telemetry: DataFrame, gap_hours: float = 2) -> DataFrame:
    """Trips of each climber on each route: a pause of more than ``gap_hours`` begins a new one.

    A reading delivered twice counts once; readings without a time or route are left out.
    Altitudes that are NULL, not a number or below -500 m are skipped, their readings count.
    Each range of readings is split into trips by itself. Only a key's first and last trip in
    a range can go on in another one; these few are put together afterwards.
    """
    height = F.when(~F.isnan("altitude_m") & (F.col("altitude_m") >= LOWEST_M), F.col("altitude_m")).alias("height")
    order = ["timestamp", "reading_id"]
    parts = in_order(telemetry.where("timestamp IS NOT NULL AND route_id IS NOT NULL").select(*_KEYS, *order, height), _KEYS, order)
    here = stretch(_KEYS, order)
    so_far, before = here.rowsBetween(Window.unboundedPreceding, 0), here.rowsBetween(Window.unboundedPreceding, -1)
    once = parts.withColumn("copy_of", F.lag("reading_id").over(here)).where("copy_of IS NULL OR copy_of <> reading_id")
    last_time = F.lag("timestamp").over(here)
    begins = last_time.isNull() | _later_than(gap_hours, F.col("timestamp"), last_time)
    readings = once.withColumn("begins", begins).withColumn(
        "started_at", F.last(F.when(F.col("begins"), F.col("timestamp")), ignorenulls=True).over(so_far))
    measured = F.when(F.col("height").isNotNull(), F.struct("height", "started_at"))
    climbed = readings.withColumn("below", F.last(measured, ignorenulls=True).over(before)).withColumn(
        "rise", F.when(F.col("below.started_at") == F.col("started_at"), _rise(F.col("height"), F.col("below.height"))).otherwise(0.0))
    at = F.when(F.col("height").isNotNull(), F.struct(*order))
    trips = climbed.groupBy("part", *_KEYS, "started_at").agg(
        F.max("timestamp").alias("ended_at"), F.count("*").alias("readings"), F.max("height").alias("top_m"),
        F.sum("rise").alias("ascent_m"), F.min_by("height", at).alias("first_m"), F.max_by("height", at).alias("last_m"))

    of_key = Window.partitionBy("part", *_KEYS)
    outer = (F.col("started_at") == F.min("started_at").over(of_key)) | (F.col("started_at") == F.max("started_at").over(of_key))
    split = F.broadcast(split_keys(parts, _KEYS).withColumn("split", F.lit(True)))
    stored = materialize(trips.withColumn("outer", outer).join(split, ["part", *_KEYS], "left").withColumn(
        "open", F.col("outer") & F.col("split").isNotNull()), fresh_dir(telemetry.sparkSession, "trips"))
    columns = [*_KEYS, "started_at", "ended_at", "readings", "top_m", "ascent_m"]
    return stored.where("NOT open").select(columns).unionByName(_put_together(stored.where("open"), gap_hours).select(columns))


def _put_together(pieces: DataFrame, gap_hours: float) -> DataFrame:
    """Whole trips from their pieces in several ranges."""
    by_time = Window.partitionBy(*_KEYS).orderBy("started_at", "part")
    last_end = F.lag("ended_at").over(by_time)
    begins = last_end.isNull() | _later_than(gap_hours, F.col("started_at"), last_end)
    dated = pieces.withColumn("begins", begins).withColumn(
        "trip", F.last(F.when(F.col("begins"), F.col("started_at")), ignorenulls=True).over(by_time))
    below = F.last("last_m", ignorenulls=True).over(
        Window.partitionBy(*_KEYS, "trip").orderBy("started_at", "part").rowsBetween(Window.unboundedPreceding, -1))
    return dated.withColumn("rise", _rise(F.col("first_m"), below)).groupBy(*_KEYS, F.col("trip").alias("started_at")).agg(
        F.max("ended_at").alias("ended_at"), F.sum("readings").alias("readings"), F.max("top_m").alias("top_m"),
        F.sum(F.col("ascent_m") + F.col("rise")).alias("ascent_m"))


def climber_weather_exposure(telemetry: DataFrame, weather: DataFrame, hours: float = 2) -> DataFrame:
    """Weather that each climber met on each route and day, from the latest report at every reading.

    A report counts for up to ``hours``. Of several reports at one time, the one with the largest id
    counts. Readings without a report are kept as 'no report'. Readings and reports are brought into
    one order of time, in which the latest report is carried forward: no reading is compared with
    more than one report.
    """
    known = "timestamp IS NOT NULL AND route_id IS NOT NULL"
    reports = weather.where(known).select(
        "route_id", "timestamp", F.lit(0).alias("kind"), "reading_id",
        F.struct("timestamp", F.coalesce("condition", F.lit("unknown")).alias("condition"), "wind_kmh", "temperature_c").alias("report"))
    readings = telemetry.where(known).select("route_id", "timestamp", F.lit(1).alias("kind"), "reading_id", "climber_id")
    order = ["timestamp", "kind", "reading_id"]
    parts = in_order(readings.unionByName(reports, allowMissingColumns=True), ["route_id"], order)
    copy_of = F.lag(F.struct("kind", "reading_id")).over(stretch(["route_id"], order))
    met = with_latest(parts.withColumn("copy_of", copy_of), ["route_id"], order, F.col("report"), "latest").where(
        (F.col("kind") == 1) & (F.col("copy_of").isNull() | (F.col("copy_of") != F.struct("kind", "reading_id"))))
    fresh = F.when(~_later_than(hours, F.col("timestamp"), F.col("latest.timestamp")), F.col("latest"))
    return met.withColumn("report", fresh).groupBy(
        "climber_id", "route_id", utc_day("timestamp").alias("day"),
        F.coalesce("report.condition", F.lit("no report")).alias("condition")).agg(
        F.count("*").alias("readings"), F.max("report.wind_kmh").alias("max_wind_kmh"),
        F.min("report.temperature_c").alias("min_temperature_c"))


def climbing_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climbing_trips(spark.read.parquet(table_path(tables_dir, "climber_telemetry")))


def climber_weather_exposure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climber_weather_exposure(spark.read.parquet(table_path(tables_dir, "climber_telemetry")),
                                    spark.read.parquet(table_path(tables_dir, "route_weather")))
