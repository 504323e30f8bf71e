"""Reports on closed routes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.dates import parse_ymd_date
from cairn.session import table_path


def closed_routes_by_day(closures: DataFrame, year: int = 2025) -> DataFrame:
    """(day, route_id) for each day of the year and each route closed on it.

    A closure without a real end date lasts through the year. One without a real
    start date, or that ends before it starts, closes nothing.
    """
    first, last = F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))
    dated = closures.select(F.col("RouteId").alias("route_id"), parse_ymd_date("StartDate").alias("start"),
                            parse_ymd_date("EndDate").alias("end"))
    inside = dated.where("start IS NOT NULL AND (end IS NULL OR end >= start)").select(
        "route_id", F.greatest("start", first).alias("start"), F.least(F.coalesce("end", last), last).alias("end"))
    return inside.where("start <= end").select(F.explode(F.sequence("start", "end")).alias("day"), "route_id").distinct()


def closed_routes_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return closed_routes_by_day(spark.read.parquet(table_path(tables_dir, "route_closures")))
