"""Reports on customers: what they buy together, and one profile for each of them.

A climber's id is compared in upper case without outer white space; rows without one are left out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.dates import trim_space, utc_day
from cairn.session import table_path

BLOCK = 100  # products of a basket that are paired at a time


def _climber(column: str) -> Column:
    return F.upper(trim_space(column)).alias("climber_id")


def products_bought_together(web: DataFrame, stores: DataFrame, top: int = 5, block: int = BLOCK) -> DataFrame:
    """For every product the ``top`` others that most baskets hold as well.

    A basket is what one climber bought on one UTC day, on the website and in stores. Its products are
    dealt into blocks of about ``block``, and pairs are made from two blocks at a time, so a basket
    with very many products spreads over many rows and tasks.
    """
    columns = ["ClimberId", "Timestamp", "ProductCode"]
    items = web.select(columns).unionByName(stores.select(columns)).where("Timestamp IS NOT NULL").select(
        _climber("ClimberId"), utc_day("Timestamp").alias("day"), F.col("ProductCode").alias("product_code")).where(
        "climber_id <> ''").distinct()
    basket = ["climber_id", "day"]
    sizes = items.groupBy(*basket).agg(F.ceil(F.count("*") / block).alias("blocks"))
    large = sizes.where("blocks > 1")
    dealt = items.join(large, basket, "left").withColumn(
        "block", F.pmod(F.xxhash64("product_code"), F.coalesce("blocks", F.lit(1))))
    blocks = dealt.groupBy(*basket, "block").agg(F.collect_list("product_code").alias("products"))
    others = blocks.select(*basket, F.col("products").alias("others"))
    pairs = blocks.join(others, basket).select(F.explode("products").alias("product_code"), "others").select(
        "product_code", F.explode("others").alias("other_product_code")).where("product_code <> other_product_code")
    counts = pairs.groupBy("product_code", "other_product_code").agg(F.count("*").alias("baskets"))
    best = Window.partitionBy("product_code").orderBy(F.desc("baskets"), "other_product_code")
    held = items.groupBy("product_code").agg(F.count("*").alias("held"))
    return counts.withColumn("companion_rank", F.row_number().over(best)).where(F.col("companion_rank") <= top).join(
        held, "product_code").select("product_code", "companion_rank", "other_product_code", "baskets",
                                     (F.col("baskets") / F.col("held")).alias("share"))


def _once(rows: DataFrame, *columns: Column) -> DataFrame:
    """The columns of rows that differ; rows are told apart by 128 bits of hash, so long texts aren't moved."""
    return rows.select(*columns, F.xxhash64(*rows.columns).alias("h0"), F.xxhash64(F.lit(1), *rows.columns).alias("h1")).distinct()


def climber_profiles(web: DataFrame, stores: DataFrame, feedback: DataFrame, posts: DataFrame, telemetry: DataFrame) -> DataFrame:
    """One row for each climber found in any of the tables; repeated rows count once.

    Each table adds partial rows with its own columns, and one aggregation brings them together.
    """
    def bought(rows: DataFrame) -> DataFrame:
        once = _once(rows, _climber("ClimberId"), F.col("Timestamp"), F.col("Quantity"), F.col("UnitPrice"))
        return once.select("climber_id", F.lit(1).alias("purchase"), F.col("Quantity").alias("units"),
                           (F.col("Quantity") * F.col("UnitPrice")).alias("spend"), F.col("Timestamp").alias("bought_at"))

    rated = _once(feedback, _climber("climber_id"), F.when(F.col("rating").between(1, 5), F.col("rating")).alias("rating"))
    days = telemetry.where("timestamp IS NOT NULL").select(_climber("climber_id"), utc_day("timestamp").alias("climbed_on")).distinct()
    parts = [bought(web), bought(stores), rated.select("climber_id", "rating", F.lit(1).alias("comment")),
             _once(posts, _climber("climber_id")).select("climber_id", F.lit(1).alias("post")), days,
             telemetry.select(_climber("climber_id")).distinct()]

    def total(column: str, name: str, zero: float = 0) -> Column:
        return F.coalesce(F.sum(column), F.lit(zero)).alias(name)

    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where("climber_id <> ''").groupBy("climber_id").agg(
        total("purchase", "purchases"), total("units", "units"), total("spend", "spend", 0.0),
        F.min("bought_at").alias("first_purchase"), F.max("bought_at").alias("last_purchase"),
        total("comment", "feedback"), F.avg("rating").alias("mean_rating"), total("post", "posts"),
        F.count("climbed_on").alias("climbing_days"))


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [spark.read.parquet(table_path(tables_dir, name)) for name in names]


def products_bought_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products_bought_together(*_tables(spark, tables_dir, "web_purchases", "store_purchases"))


def climber_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climber_profiles(*_tables(
        spark, tables_dir, "web_purchases", "store_purchases", "feedback", "social_posts", "climber_telemetry"))
