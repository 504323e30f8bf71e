"""Stored tables: write, read back, and day-partitioned writes that replace only
the days present in the new data."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.dates import utc_day


def materialize(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Writes a table as Parquet and returns a scan of the stored copy.

    An unpartitioned copy is read back with the schema just written, so no
    job is spent reading file footers.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reader = df.sparkSession.read
    if not partition_by and mode == "overwrite":
        reader = reader.schema(df.schema)
    return reader.parquet(path)


T = TypeVar("T")

# Most independent table writes of one flow in flight at once, as in the flow settings.
MAX_CONCURRENT_WRITES = 20


def run_concurrently(steps: dict[str, Callable[[], T]], max_concurrent: int = MAX_CONCURRENT_WRITES) -> dict[str, T]:
    """Runs independent steps of a flow, each submitting its own Spark jobs, at the same time.

    The jobs share the cluster, so small steps no longer wait for each other.
    Returns each step's result by name; the first failure is raised once every
    submitted step has ended.
    """
    if len(steps) <= 1:
        return {name: step() for name, step in steps.items()}
    with ThreadPoolExecutor(max_workers=min(max_concurrent, len(steps))) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
    return {name: future.result() for name, future in futures.items()}


def _build_and_store(rows: DataFrame | Callable[[], DataFrame], path: str) -> DataFrame:
    return materialize(rows() if callable(rows) else rows, path)


def materialize_many(tables: dict[str, tuple[DataFrame | Callable[[], DataFrame], str]],
                     max_concurrent: int = MAX_CONCURRENT_WRITES) -> dict[str, DataFrame]:
    """Writes independent tables as concurrent jobs; ``tables`` maps a name to ``(rows, path)``.

    ``rows`` may be a function that builds the DataFrame, so that the file
    listing of a source scan also runs in the step's own thread. Returns a
    scan of each stored copy.
    """
    return run_concurrently({name: partial(_build_and_store, rows, path) for name, (rows, path) in tables.items()},
                            max_concurrent)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scans a stored table."""
    return spark.read.parquet(path)


def write_time_partitioned(df: DataFrame, path: str, ts_col: str, part_col: str = "day",
                           num_partitions: int | None = None) -> DataFrame:
    """Stores ``df`` with one folder per UTC day of ``ts_col`` (NULL times in their own folder).

    Rewriting replaces only the days present in ``df`` (dynamic partition
    overwrite); other days stay. The rows are range-partitioned by (day, time)
    first, so each task writes few day folders and a very busy day is split
    over several tasks instead of landing in one.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dated = df.withColumn(part_col, utc_day(ts_col))
    (dated.repartitionByRange(n, F.col(part_col).asc_nulls_first(), F.col(ts_col).asc_nulls_first())
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part_col).parquet(path))
    return spark.read.parquet(path)
