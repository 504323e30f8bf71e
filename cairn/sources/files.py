"""File readers for the lake: CSV and Parquet, single files or partitioned
folder sets, with optional row lineage.

Partitioned sets are addressed like ``<root>/sales/stores/year=`` plus an
include glob such as ``*/month=*/day=*/*.parquet``. The glob's first part is appended
with no slash, its last part selects files by name, and the levels between are found as
partition folders. ``basePath`` is the folder above the first partition level, so
Spark keeps the ``year``, ``month`` and ``day`` partition columns and prunes
folders from filters on them.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

FORMATS = {".csv": "csv", ".parquet": "parquet", ".pq": "parquet", ".json": "json", ".orc": "orc"}


# Read in place of a quoted empty field, so that ``""`` (an empty string) and an
# unquoted empty field (NULL) stay apart; it is turned back into ``''`` after the scan.
EMPTY_MARKER = "\u0000"


def keep_empty_strings(df: DataFrame) -> DataFrame:
    """Turns the empty-field marker of a CSV scan back into ``''`` in every string column."""
    fixed = {f.name: F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name))
             for f in df.schema.fields if f.dataType.simpleString() == "string"}
    return df.withColumns(fixed) if fixed else df


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, multi_line: bool = True,
             **options) -> DataFrame:
    """CSV with a header; quoted fields may hold commas, doubled quotes and newlines.

    NULL (an unquoted empty field) and ``''`` (a quoted empty field) stay
    distinct and values are not trimmed. Multi-line files cannot be split
    across tasks; pass ``multi_line=False`` for large single-line files.
    Without a schema the types are inferred.
    """
    opts = {**CSV_OPTIONS, "multiLine": str(multi_line).lower(), "emptyValue": EMPTY_MARKER, **options}
    reader = spark.read.options(**opts)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return keep_empty_strings(reader.csv(path))


def format_of(path: str) -> str:
    """File format from a path's extension (Parquet for folders without one)."""
    ext = posixpath.splitext(path.rstrip("/"))[1].lower()
    return FORMATS.get(ext, "parquet")


def read_auto(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Reads a file whose parser is picked by its extension."""
    fmt = format_of(path)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    reader = spark.read.format(fmt)
    return (reader.schema(schema) if schema is not None else reader).load(path)


def read_partitioned(spark: SparkSession, prefix: str, include: str, fmt: str = "parquet",
                     schema: StructType | str | None = None, **options) -> DataFrame:
    """Reads the files under ``prefix`` that match ``include``, keeping partition columns."""
    base = prefix if prefix.endswith("/") else posixpath.dirname(prefix)
    csv = fmt == "csv"
    opts = {**(CSV_OPTIONS if csv else {}), **({"emptyValue": EMPTY_MARKER} if csv else {}), **options,
            "basePath": base}
    reader = spark.read.format(fmt).options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    elif csv:
        reader = reader.option("inferSchema", "true")
    folders, _, files = include.partition("/")
    if files:  # Only the first level is expanded here; Spark lists the folders below it in parallel.
        df = reader.option("pathGlobFilter", posixpath.basename(files)).load(prefix + folders)
    else:
        df = reader.load(prefix + include)
    return keep_empty_strings(df) if csv else df


def read_from_root(spark: SparkSession, root: str, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Reads ``path`` relative to a lake root such as ``gs://bucket/lake``, ``abfss://...`` or a local folder."""
    return read_auto(spark, root.rstrip("/") + "/" + path.lstrip("/"), schema)


def with_lineage(df: DataFrame, ingested_at: Column | None = None, uri_col: str = "raw_uri",
                 time_col: str = "ingested_at") -> DataFrame:
    """Adds the source file of each row and the load time.

    Call it directly on a file scan. ``current_timestamp()`` is fixed once per
    query (per micro-batch in a stream), so every row of one run shares it.
    """
    return df.select("*", F.col("_metadata.file_path").alias(uri_col),
                     (ingested_at if ingested_at is not None else F.current_timestamp()).alias(time_col))
