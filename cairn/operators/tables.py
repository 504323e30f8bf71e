"""Table-shaping operators: projection with casts, constants, schema conforming,
name styles, deduplication and aligned unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from cairn.functions.names import all_caps, snake_case

NAME_STYLES = {"snake_case": snake_case, "ALL_CAPS": all_caps}


def _type_name(t: DataType | str) -> str:
    return t if isinstance(t, str) else t.simpleString()


def select_cast(df: DataFrame, spec: Mapping[str, tuple[Column | str, DataType | str]]) -> DataFrame:
    """Keeps every column and adds ``name: (expression, type)`` columns, each cast to its type."""
    extra = [(F.col(e) if isinstance(e, str) else e).cast(_type_name(t)).alias(n) for n, (e, t) in spec.items()]
    return df.select("*", *extra)


def with_constants(df: DataFrame, values: Mapping[str, tuple[object, DataType | str]]) -> DataFrame:
    """Adds or overwrites columns with typed constants; ``None`` gives a typed NULL."""
    return df.withColumns({n: F.lit(v).cast(_type_name(t)) for n, (v, t) in values.items()})


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Output exactly ``schema``: missing lists become ``[]``, other missing columns NULL,
    extra columns are dropped and the order is fixed. Works on empty input."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, ArrayType):
            cols.append(F.array().cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def drop_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keeps rows where every given column is non-null (``''`` stays)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def normalize_names(df: DataFrame, style: str = "snake_case") -> DataFrame:
    """Renames every column to a style; two columns landing on one name is an error."""
    rename = NAME_STYLES[style]
    new = [rename(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, name in zip(df.columns, new):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {old!r} both become {name!r}")
        seen[name] = old
    return df.toDF(*new)


def distinct_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keeps rows equal in every column (or in ``subset``) once; NULL equals NULL here."""
    return df.dropDuplicates(list(subset)) if subset else df.distinct()


def clean(df: DataFrame, style: str = "snake_case") -> DataFrame:
    """Normalizes column names, then keeps exact repeat rows once. Idempotent."""
    return distinct_rows(normalize_names(df, style))


def union_aligned(frames: Sequence[tuple[DataFrame, Mapping[str, tuple[object, DataType | str]]]]) -> DataFrame:
    """Pads each frame with its own constants, then appends all by column name, keeping duplicates.

    Every frame must end up with the same set of columns; a mismatch raises.
    """
    padded = [with_constants(df, consts) for df, consts in frames]
    names = set(padded[0].columns)
    for other in padded[1:]:
        if set(other.columns) != names:
            raise ValueError(f"column mismatch: {sorted(names ^ set(other.columns))}")
    out = padded[0]
    for other in padded[1:]:
        out = out.unionByName(other)
    return out


def stack_tagged(frames: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Labels each frame with its tag and appends them by column name."""
    items = [df.withColumn(tag_col, F.lit(tag)) for tag, df in frames.items()]
    out = items[0]
    for other in items[1:]:
        out = out.unionByName(other)
    return out


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Appends frames with the same columns by name, keeping duplicates."""
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out
