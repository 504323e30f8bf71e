"""Intermediate tables in the shared folder, removed once nothing reads them, and names for working columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.session import fresh_dir


def unused(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as it takes to be no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


class Workspace:
    """Stores DataFrames as Parquet under one new folder of the shared checkpoint folder.

    Storing cuts the lineage: a lost executor costs a reread, not a recomputation.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self.spark = spark
        self.root = fresh_dir(spark, prefix)
        self._made: list[str] = []

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{len(self._made)}"
        self._made.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *tables: DataFrame) -> None:
        """Removes tables stored here; anything else is left alone."""
        jvm = self.spark.sparkContext._jvm
        for table in tables:
            for file in table.inputFiles()[:1]:
                for path in self._made:
                    if f"{path.split(':')[-1].lstrip('/')}/" in file:
                        target = jvm.org.apache.hadoop.fs.Path(path)
                        target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
