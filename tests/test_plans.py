"""Physical-plan properties the jobs rely on at scale."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cairn.plans import films, purchases, runs
from cairn.session import fresh_dir
from cairn.sources.files import read_partitioned


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_popular_films_limits_before_the_shuffle(spark, data_root):
    plan = plan_of(films.top_popular_films(films.read_films(spark, os.path.join(data_root, "sf0.01"))))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_per_decade_sample_limits_before_the_shuffle(spark, data_root):
    plan = plan_of(films.sample_films_per_decade(films.read_films(spark, os.path.join(data_root, "sf0.01"))))
    assert "WindowGroupLimit" in plan


def test_language_lookup_is_broadcast(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    plan = plan_of(films.language_counts(films.read_films(spark, tables), films.read_languages(spark, tables)))
    assert "BroadcastHashJoin" in plan


def test_genre_lookup_stays_in_the_jvm(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    plan = plan_of(films.genres_by_decade(films.map_genres(films.read_films(spark, tables),
                                                           films.read_genres(spark, tables))))
    assert "EvalPython" not in plan and "SortMergeJoin" not in plan and "Subquery" in plan


def test_release_trends_scan_films_once(spark, data_root):
    plan = plan_of(films.release_trends(films.read_films(spark, os.path.join(data_root, "sf0.01"))))
    assert "Expand" in plan and plan.count("FileScan") == 1
    assert "ReadSchema: struct<release_date:string>" in plan


def test_failure_streaks_shuffle_runs_once_by_flow_and_day(spark, data_root):
    plan = plan_of(runs.run_failure_streaks(runs.read_flow_runs(spark, os.path.join(data_root, "sf0.01"))))
    assert any("REPARTITION_BY_COL" in line and "_day" in line for line in plan.splitlines())
    assert "hashpartitioning(event_id" not in plan


def test_store_counts_combine_before_the_shuffle(spark, data_root):
    plan = plan_of(purchases.top_stores(purchases.read_channel(spark, os.path.join(data_root, "sf0.01"), "store")))
    assert "partial_count" in plan and "TakeOrderedAndProject" in plan


def test_partitioned_reads_prune_folders(spark):
    root = fresh_dir(spark, "pruning")
    rows = spark.createDataFrame([(i, dt.datetime(2025, 1 + i % 3, 1 + i % 5)) for i in range(30)], "id int, ts timestamp")
    (rows.withColumns({"year": F.year("ts"), "month": F.month("ts"), "day": F.dayofmonth("ts")})
     .write.partitionBy("year", "month", "day").parquet(f"{root}/events"))
    df = read_partitioned(spark, f"{root}/events/year=", "*/month=*/day=*/*.parquet", schema="id int, ts timestamp")
    pruned = df.where(F.col("month") == 2)
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
    assert pruned.count() == 10 and set(df.columns) >= {"year", "month", "day"}


def test_theme_summaries_run_only_on_sampled_rows(spark, data_root):
    plan = plan_of(films.themes_by_decade(films.read_films(spark, os.path.join(data_root, "sf0.01"))))
    lines = plan.splitlines()
    python = [i for i, line in enumerate(lines) if "ArrowEvalPython" in line]
    limit = [i for i, line in enumerate(lines) if "_sample_rank" in line and "Filter" in line]
    assert python and limit and max(python) < min(limit)
