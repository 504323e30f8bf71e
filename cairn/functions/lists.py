"""List-valued column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def parse_id_list(c) -> Column:
    """Genre-id text such as ``[18, 35]`` to ``array<bigint>``.

    NULL and ``''`` give NULL. Otherwise only ASCII digits and commas are kept,
    the rest is split on commas, empty pieces and pieces beyond the 64-bit range
    are dropped and the others are read as integers in order: ``'[]'`` gives
    ``[]``, ``'[-5, 1.5]'`` gives ``[5, 15]`` and ``'[1 2]'`` gives ``[12]``.
    """
    text = F.col(c) if isinstance(c, str) else c
    pieces = F.split(F.regexp_replace(text, "[^0-9,]", ""), ",")
    numbers = F.transform(F.filter(pieces, lambda p: p != ""), lambda p: p.try_cast("bigint"))
    return F.when(text.isNull() | (text == ""), F.lit(None).cast("array<bigint>")).otherwise(
        F.filter(numbers, lambda n: n.isNotNull()))


def fill_empty_array(c, element_type: DataType | str) -> Column:
    """Replaces a NULL list with an empty one of the given element type."""
    col = F.col(c) if isinstance(c, str) else c
    elem = element_type if isinstance(element_type, str) else element_type.simpleString()
    return F.coalesce(col, F.array().cast(f"array<{elem}>"))
