"""Columns that tables lack or add, against those their transforms need."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.tables import normalize_names
from cairn.plans.purchases import CHANNELS
from cairn.session import table_path

FILM_COLUMNS = ["id", "title", "original_title", "original_language", "overview", "release_date", "popularity", "genre_ids"]
PURCHASE_COLUMNS = ["id", "timestamp", "store_id", "climber_id", "product_code", "quantity", "unit_price", "vendor_id"]


def check_expected_columns(table: DataFrame, name: str, expected: list[str]) -> DataFrame:
    """One row per column that is expected or there: its status and how many rows fill it, from one scan."""
    rows = normalize_names(table)

    def line(column: str):
        there = column in rows.columns
        status = "missing" if not there else "present" if column in expected else "unexpected"
        return F.struct(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.lit(status).alias("status"),
                        (F.count(F.col(column)) if there else F.lit(0).cast("long")).alias("filled_rows"))

    return rows.agg(F.array(*map(line, dict.fromkeys([*expected, *rows.columns]))).alias("lines")).selectExpr("inline(lines)")


def check_expected_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    expected = {"films": FILM_COLUMNS} | dict.fromkeys(CHANNELS.values(), PURCHASE_COLUMNS)
    return reduce(DataFrame.unionByName, [check_expected_columns(spark.read.parquet(table_path(tables_dir, name)), name, columns)
                                          for name, columns in expected.items()])
