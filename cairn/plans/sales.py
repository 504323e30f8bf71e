"""Sales over time: monthly metrics, returning buyers, and what warehouses have to restock.

Purchases delivered twice (rows equal in every column) count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.dates import trim_space, utc_day, utc_month
from cairn.operators.tables import clean
from cairn.plans.purchases import CHANNELS, read_channel
from cairn.session import table_path


def sales_metrics_by_month(raw: dict[str, DataFrame]) -> DataFrame:
    """Purchases, units and revenue per channel, product and UTC month.

    ``growth`` is the revenue divided by that of the month before, NULL if that month has
    no purchase or no revenue.
    """
    dated = reduce(DataFrame.unionByName, [
        clean(rows).where("timestamp IS NOT NULL").select(
            F.lit(channel).alias("channel"), "product_code", utc_month("timestamp").alias("month"), "quantity", "unit_price")
        for channel, rows in raw.items()])
    months = dated.groupBy("channel", "product_code", "month").agg(
        F.count("*").alias("purchases"), F.sum("quantity").alias("units"),
        F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0.0)).alias("revenue"))
    earlier = Window.partitionBy("channel", "product_code").orderBy("month")
    follows = F.lag("month").over(earlier) == F.add_months("month", -1)
    return months.withColumn("growth", F.when(follows, F.try_divide("revenue", F.lag("revenue").over(earlier))))


def climber_retention(web: DataFrame, stores: DataFrame) -> DataFrame:
    """How many climbers of each month's new buyers bought again in each later month."""
    bought = web.select("ClimberId", "Timestamp").unionByName(stores.select("ClimberId", "Timestamp")).where(
        "Timestamp IS NOT NULL").select(F.upper(trim_space("ClimberId")).alias("climber"), utc_month("Timestamp").alias("month"))
    # At most one row per climber and month from here on, however much a climber buys.
    active = bought.where("climber <> ''").distinct().withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("climber")))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = active.groupBy("cohort_month", later.alias("months_later")).agg(F.count("*").alias("climbers"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("climbers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("retained", F.col("climbers") / F.col("cohort_size"))


def warehouse_restock_by_week(purchases: DataFrame, stores: DataFrame) -> DataFrame:
    """Units of each product that a warehouse has to send out to replace a week's store sales.

    Sales of stores without a known warehouse are kept under NULL.
    """
    sold = clean(purchases).where("timestamp IS NOT NULL").groupBy(
        "store_id", F.trunc(utc_day("timestamp"), "week").alias("week"), "product_code").agg(F.sum("quantity").alias("units"))
    return sold.join(stores.select("store_id", "warehouse_id"), "store_id", "left").groupBy(
        "warehouse_id", "week", "product_code").agg(F.sum("units").alias("units"), F.count("*").alias("stores"))


def sales_metrics_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_metrics_by_month({channel: read_channel(spark, tables_dir, channel) for channel in CHANNELS})


def climber_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climber_retention(read_channel(spark, tables_dir, "web"), read_channel(spark, tables_dir, "store"))


def warehouse_restock_by_week_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse_restock_by_week(read_channel(spark, tables_dir, "store"),
                                     spark.read.parquet(table_path(tables_dir, "stores")))
