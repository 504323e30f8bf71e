"""Customer feedback and social feed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.dates import trim_space, utc_day, utc_month
from cairn.operators.summarize import Model, summarize_groups
from cairn.session import table_path

DEFAULT_SEED = 42
STORE_PROMPT = "These are customer comments about one store. Say in a few sentences what customers like and dislike:\n"


def read_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "feedback"))


def read_social_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "social_posts"))


def has_text(c: str):
    """Non-null and not only white space."""
    return F.col(c).isNotNull() & (trim_space(c) != "")


def distinct_feedback(feedback: DataFrame) -> DataFrame:
    """Distinct rows, with ``commented`` and a hash in place of the long comments, so that these are not shuffled."""
    return feedback.withColumns({"commented": F.coalesce(has_text("comment"), F.lit(False)),
                                 "comment_hash": F.xxhash64("comment")}).drop("comment").distinct()


def feedback_by_month(feedback: DataFrame) -> DataFrame:
    """Distinct feedback rows per source and UTC month, with how many are rated (1-5) or commented."""
    rows = distinct_feedback(feedback)
    return rows.groupBy("source", utc_month("timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("feedback"),
        F.count_if(F.col("rating").between(1, 5)).cast("bigint").alias("rated"),
        F.count_if("commented").cast("bigint").alias("commented"))


def store_feedback_ratings(feedback: DataFrame) -> DataFrame:
    """Per store and UTC month of distinct store feedback: rows, rated rows (1-5), their mean
    rating and how many gave each rating. Ratings outside 1-5 count as unrated."""
    rating = F.col("rating")
    rated = rating.between(1, 5)
    rows = distinct_feedback(feedback.where(F.col("source") == "store"))
    return rows.groupBy("store_id", utc_month("timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("feedback"),
        F.count_if(rated).cast("bigint").alias("rated"),
        F.avg(F.when(rated, rating)).alias("avg_rating"),
        *[F.count_if(rating == r).cast("bigint").alias(f"rating_{r}") for r in range(1, 6)])


def social_posts_by_platform_day(posts: DataFrame) -> DataFrame:
    """Distinct posts with a time per feed and UTC day."""
    rows = posts.distinct().where(F.col("timestamp").isNotNull())
    return rows.groupBy("platform", utc_day("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("posts"))


def feedback_summary_by_store(feedback: DataFrame, seed: int = DEFAULT_SEED, model: Model | None = None) -> DataFrame:
    """Per store: sample at most 100 distinct commented store feedback rows, join their comments
    by ``'; '`` in time then id order, cut to 9,000 characters and summarize."""
    eligible = feedback.distinct().where((F.col("source") == "store") & has_text("comment"))
    return summarize_groups(eligible, ["store_id"], "comment", ["timestamp", "feedback_id"], "summary",
                            "num_comments", n=100, max_chars=9000, seed=seed, sep="; ", summarize_each=False,
                            model=model, sample_cols=feedback.columns, prompt=STORE_PROMPT)


def feedback_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feedback_by_month(read_feedback(spark, tables_dir))


def store_feedback_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_feedback_ratings(read_feedback(spark, tables_dir))


def social_posts_by_platform_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social_posts_by_platform_day(read_social_posts(spark, tables_dir))


def feedback_summary_by_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feedback_summary_by_store(read_feedback(spark, tables_dir))
