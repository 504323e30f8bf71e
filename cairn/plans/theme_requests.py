"""Requests that ask a language model for the film themes of each decade, leaving no film out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.dates import decade, parse_ymd_date, trim_space
from cairn.operators.ordered import in_order, with_running_total
from cairn.session import fresh_dir, table_path
from cairn.sources.tables import materialize

MAX_CHARS = 9_000
SEPARATOR = "; "


def decade_theme_requests(films: DataFrame, store_path: str, max_chars: int = MAX_CHARS) -> DataFrame:
    """Packs the overviews of each decade into texts of at most ``max_chars``, in the order of titles, and stores them.

    Films count once if they repeat, and not at all without an overview or a real release date. An
    overview longer than half a text gets a request of its own. The others are laid end to end, and a new
    request begins with the first film that starts in the next half text. As each of them ends less than
    half a text later, none exceeds the limit, and every request but the last of a decade is half full.
    """
    half = max_chars // 2
    overview = F.left(trim_space("overview"), F.lit(max_chars))
    told = films.distinct().select(
        decade(parse_ymd_date("release_date")).alias("decade"), F.col("title").isNull().alias("untitled"), "title", "id",
        overview.alias("overview")).where("decade IS NOT NULL AND overview <> ''")
    space = F.length("overview") + len(SEPARATOR)
    order = ["untitled", "title", "id", "digest"]
    rows = told.withColumns({"digest": F.xxhash64("overview"), "alone": space > half, "chars": space})
    parts = in_order(rows, ["decade"], order)
    packed = with_running_total(parts, ["decade"], order, F.when(F.col("alone"), 0).otherwise(F.col("chars")), "start")
    placed = with_running_total(packed, ["decade"], order, F.col("alone").cast("int"), "before")
    shared = F.floor(F.col("start") / half)
    # One row for each decade: how many requests its shorter overviews fill.
    filled = packed.where("NOT alone").groupBy("decade").agg((F.max(shared) + 1).alias("filled"))
    number = F.when(F.col("alone"), F.coalesce("filled", F.lit(0)) + F.col("before")).otherwise(shared) + 1
    texts = F.array_sort(F.collect_list(F.struct(*order, "overview")))
    requests = placed.join(F.broadcast(filled), "decade", "left").groupBy("decade", number.cast("long").alias("request_no")).agg(
        F.array_join(F.transform(texts, lambda x: x["overview"]), SEPARATOR).alias("text"), F.count("*").alias("num_films"))
    asked = F.concat(F.lit("These are summaries of films released in the "), F.col("decade"), F.lit(
        "s, separated by semicolons. Name the themes that many of them share, in two or three sentences."))
    return materialize(requests.select("decade", "request_no", asked.alias("instructions"), "text", "num_films"), store_path)


def decade_theme_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decade_theme_requests(spark.read.parquet(table_path(tables_dir, "films")), fresh_dir(spark, "theme_requests"))
