"""Large baskets, and requests that hold every film."""

import os

import pytest
from pyspark.sql import functions as F

from cairn.plans import customers, theme_requests


def test_a_huge_basket_is_paired_in_blocks(spark):
    rows = [(" c1" if i % 2 else "C1", f"p{i:03}") for i in range(130)] + [("c2", "p000"), ("c2", "p001"), (None, "p9"), ("", "p8")]
    bought = spark.createDataFrame(rows, "ClimberId string, ProductCode string").withColumn("Timestamp", F.lit("2025-01-05").cast("timestamp"))
    got = customers.products_bought_together(bought, bought.limit(0), top=200, block=20).collect()
    pairs = {(r.product_code, r.other_product_code): r.baskets for r in got}
    assert len(pairs) == 130 * 129 and pairs["p000", "p001"] == pairs["p001", "p000"] == 2 and pairs["p129", "p000"] == 1
    assert {r.other_product_code for r in got if r.companion_rank == 1 and r.product_code == "p000"} == {"p001"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd", None])
def test_every_film_is_in_one_request(spark, data_root, folder):
    if folder:
        films = spark.read.parquet(os.path.join(data_root, folder, "films.parquet"))
    else:
        rows = [(i, f"t{i % 40}" if i % 9 else None, "1994-1-2", "x" * (i * 37 % 12_000 + 1)) for i in range(400)]
        films = spark.createDataFrame(rows + rows[:9], "id long, title string, release_date string, overview string").repartition(7)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # many ranges, as with large tables
    try:
        got = theme_requests.decade_theme_requests_job(spark, os.path.join(data_root, folder)) if folder else (
            theme_requests.decade_theme_requests(films, f"{spark.conf.get('spark.checkpoint.dir')}/requests-of-test"))
        requests = got.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    wanted = {}
    for film in films.distinct().withColumn("day", theme_requests.parse_ymd_date("release_date")).where("day IS NOT NULL").collect():
        text = (film.overview or "").strip()[:9_000]
        if text:
            wanted.setdefault(film.day.year // 10 * 10, []).append((film.title is None, film.title or "", film.id, text))
    assert {r.decade for r in requests} == set(wanted)
    for decade, found in wanted.items():
        mine = sorted((r for r in requests if r.decade == decade), key=lambda r: r.request_no)
        assert [r.request_no for r in mine] == [*range(1, len(mine) + 1)]
        assert max(len(r.text) for r in mine) <= 9_000 and sum(r.num_films for r in mine) == len(found)
        joined = sum(len(f[3]) + 2 for f in found) - 2
        assert len(mine) <= 2 + joined / 4_000 and all(f"{decade}s" in r.instructions for r in mine)
        assert sum(len(r.text) + 2 for r in mine) - 2 == joined
