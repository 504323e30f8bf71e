"""JSON field access."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_string(c, path: str) -> Column:
    """String at a JSON path; NULL for NULL input, malformed or cut-off JSON, or a missing path."""
    body = F.col(c) if isinstance(c, str) else c
    # get_json_object stops reading at the value. As an item of a list, the whole body is read; the second list
    # shows that it doesn't close the list itself.
    def items(rest: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), body, F.lit(rest)))

    valid = (items("]") == 1) & (items(",0]") == 2) & F.try_parse_json(body).isNotNull()
    return F.when(valid, F.get_json_object(body, path))
