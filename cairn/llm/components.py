"""Connected components of a link table by alternating star contractions.

Each step replaces links by links to the smallest neighbour (Kiveris et al., 2014). A few
steps suffice even for long chains, no neighbourhood is gathered anywhere, and the number
of links never grows beyond its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.storage import Workspace


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = F.least("a", F.min("b").over(Window.partitionBy("a"))).alias("least")
    return both.select("a", "b", least).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = F.min("b").over(Window.partitionBy("a")).alias("least")
    near = down.select("a", "b", least)
    return near.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
        near.select("a", F.col("least").alias("b"))).where("a <> b")


def components(links: DataFrame, work: Workspace) -> DataFrame:
    """(a, b) links, none of them NULL, to (node, component): each linked node but the smallest of
    its component, with that smallest node."""
    now = work.store(links.where("a <> b").select("a", "b").distinct())
    state = None
    while True:
        new = work.store(_small_star(_large_star(now)).distinct())
        work.drop(now)
        now = new
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = seen
