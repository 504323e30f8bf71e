"""Data-quality checks and table profiles.

Every check yields one row ``(table_name, check_name, column_name, observed,
passed)``. For column checks ``observed`` is the number of violating rows; for
count checks it is the row count. All checks of a table cost one scan. A
failing check is reported and never removes rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_SCHEMA = "table_name string, check_name string, column_name string, observed bigint, passed boolean"


@dataclass(frozen=True)
class Check:
    name: str
    column: str | None = None
    value: object = None

    def observed(self) -> Column:
        c = F.col(self.column) if self.column else None
        if self.name == "not_null":
            return F.count_if(c.isNull())
        if self.name == "not_empty":
            return F.count_if(c.isNull() | (c.cast("string") == ""))
        if self.name == "less_than_or_equal":
            return F.count_if(c > F.lit(self.value))
        if self.name in ("count_greater_than", "count_equal"):
            return F.count(F.lit(1))
        raise ValueError(f"unknown check {self.name}")

    def passed(self, observed: Column) -> Column:
        if self.name == "count_greater_than":
            return observed > F.lit(self.value)
        if self.name == "count_equal":
            return observed == F.lit(self.value)
        return observed == 0


def not_null(column: str) -> Check:
    return Check("not_null", column)


def not_empty(column: str) -> Check:
    """Fails on NULL and on ``''``."""
    return Check("not_empty", column)


def less_than_or_equal(column: str, value) -> Check:
    """Inclusive upper bound; NULLs are left to ``not_null``."""
    return Check("less_than_or_equal", column, value)


def count_greater_than(count: int) -> Check:
    return Check("count_greater_than", None, count)


def count_equal(count: int) -> Check:
    return Check("count_equal", None, count)


def run_checks(df: DataFrame, checks: Sequence[Check], table_name: str) -> DataFrame:
    """Evaluates all checks of a table in one aggregate and returns one row per check."""
    observed = [chk.observed().cast("bigint").alias(f"_c{i}") for i, chk in enumerate(checks)]
    one_row = df.agg(*observed)
    rows = [F.struct(F.lit(table_name).alias("table_name"), F.lit(chk.name).alias("check_name"),
                     F.lit(chk.column).cast("string").alias("column_name"),
                     F.col(f"_c{i}").alias("observed"), chk.passed(F.col(f"_c{i}")).alias("passed"))
            for i, chk in enumerate(checks)]
    return one_row.select(F.inline(F.array(*rows)))


def union_checks(results: Sequence[DataFrame]) -> DataFrame:
    """All check rows of several tables in one result."""
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: name, position from 1, simple type name, the table's row count,
    an empty-table flag and a flag for names that clash ignoring case."""
    fields = df.schema.fields
    lowered = [f.name.lower() for f in fields]
    meta = [(table_name, f.name, i + 1, f.dataType.simpleString(), lowered.count(f.name.lower()) > 1)
            for i, f in enumerate(fields)]
    spark = df.sparkSession
    columns = spark.createDataFrame(
        meta, "table_name string, column_name string, position int, data_type string, name_clash boolean")
    count = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).withColumn("table_name", F.lit(table_name))
    return (columns.join(F.broadcast(count), "table_name")
            .select("table_name", "column_name", "position", "data_type", "row_count",
                    (F.col("row_count") == 0).alias("is_empty"), "name_clash"))


def report(checks: DataFrame) -> list:
    """Collects check rows (one per check) and logs the failed ones."""
    import logging

    rows = checks.collect()
    log = logging.getLogger("cairn.checks")
    for r in rows:
        if not r.passed:
            log.warning("check failed: %s %s %s observed=%s", r.table_name, r.check_name, r.column_name, r.observed)
    return rows


def store_checked(df: DataFrame, path: str, checks: Sequence[Check], table_name: str,
                  order_by: Sequence[str] | None = None) -> DataFrame:
    """Stores a table, evaluates its checks on the stored copy (one scan), keeps the check
    rows beside it as ``<path>_checks``, logs failures and returns the stored table.

    Failed checks are reported and never remove rows.
    """
    from cairn.sources.tables import materialize

    stored = materialize(df, path)
    results = run_checks(stored, checks, table_name)
    results.write.mode("overwrite").parquet(f"{path}_checks")
    report(df.sparkSession.read.parquet(f"{path}_checks"))
    return stored.orderBy(*order_by) if order_by else stored
