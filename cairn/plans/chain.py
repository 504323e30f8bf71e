"""The hourly chain: load the lake, then transform the purchases if the load succeeded.

Every run is recorded in a ledger when it ends, failed ones included, with the run that started
it. What starts next depends on the newest load alone, however many succeeded before it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.quality import report
from cairn.plans.lake import LAKE_TABLES, lake_extract_load
from cairn.plans.purchases import EXPECTED_UNION_ROWS, purchases_transform

LOAD, TRANSFORM = "extract-load", "transform-demo"
LEDGER_SCHEMA = "run_no int, flow string, type string, started_by int, row_count bigint, ended_at timestamp"


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The recorded runs; a new ledger is created empty."""
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("ignore").parquet(path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def run_recorded(spark: SparkSession, ledger: str, flow: str, work: Callable[[], int], started_by: int | None = None) -> None:
    """Runs ``work`` and records how it ended and the rows it returned. A failure is recorded and logged, not raised.

    Runs are numbered in the order in which they end. One chain at a time writes to a ledger.
    """
    try:
        rows, kind = work(), "FlowRunSuccess"
    except Exception:
        logging.getLogger(__name__).exception("%s failed", flow)
        rows, kind = None, "FlowRunError"
    number = (read_ledger(spark, ledger).agg(F.max("run_no")).first()[0] or 0) + 1
    run = spark.createDataFrame([(number, flow, kind, started_by, rows, None)], LEDGER_SCHEMA)
    run.withColumn("ended_at", F.current_timestamp()).write.mode("append").parquet(ledger)


def newest_success(spark: SparkSession, ledger: str, flow: str) -> int | None:
    """Number of the newest run of a flow if it succeeded."""
    newest = read_ledger(spark, ledger).where(F.col("flow") == flow).agg(F.max(F.struct("run_no", "type")).alias("run")).first().run
    return newest.run_no if newest and newest.type == "FlowRunSuccess" else None


def load_and_transform(spark: SparkSession, lake_root: str, closures_path: str, store_dir: str, ledger: str,
                       feedback_root: str | None = None) -> None:
    """One hour of the chain. Tables are stored under ``store_dir``; failed data checks are reported and stop nothing."""
    lake, read = f"{store_dir}/lake", spark.read.parquet

    def load() -> int:
        checks = lake_extract_load(spark, lake_root, closures_path, lake, feedback_root=feedback_root)
        report(checks)
        return sum(read(f"{lake}/{name}").count() for name in LAKE_TABLES)

    def transform() -> int:
        report(purchases_transform(*(read(f"{lake}/{name}") for name in ("sales_stores", "sales_website", "sales_vendors")),
                                   f"{store_dir}/transform", EXPECTED_UNION_ROWS))
        return read(f"{store_dir}/transform/union_purchases").count()

    run_recorded(spark, ledger, LOAD, load)
    started_by = newest_success(spark, ledger, LOAD)
    if started_by is not None:
        run_recorded(spark, ledger, TRANSFORM, transform, started_by)
