"""Row, group and whole-table text summaries.

The default summarizer is extractive (see ``cairn.functions.text``). A caller
may pass ``model``: a function from a pandas Series of texts to a Series of
summaries (for example a client for a language model). It runs inside
Arrow-batched pandas UDFs on the executors and only ever sees the rows that
need a summary: group summaries sample first, then summarize.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cairn.functions.text import extractive_summary
from cairn.operators.aggregates import ordered_texts, string_agg_all
from cairn.operators.ranking import sample_per_group
from cairn.session import ship_package

Model = Callable[[pd.Series], pd.Series]


def summary_column(text: Column | str, model: Model | None = None, prompt: str | None = None) -> Column:
    """Summary of each value; NULL stays NULL. ``prompt`` is prefixed for a caller's model."""
    col = F.col(text) if isinstance(text, str) else text
    if model is None:
        return extractive_summary(col)
    ship_package(SparkSession.active())

    @F.pandas_udf(StringType())
    def _model(texts: pd.Series) -> pd.Series:
        mask = texts.notna()
        out = pd.Series([None] * len(texts), index=texts.index, dtype=object)
        if mask.any():
            inputs = texts[mask] if prompt is None else prompt + texts[mask]
            out[mask] = list(model(inputs))
        return out

    return _model(col)


def summarize_rows(df: DataFrame, text_col: str, out_col: str, model: Model | None = None,
                   prompt: str | None = None) -> DataFrame:
    """Adds one summary per row."""
    return df.withColumn(out_col, summary_column(text_col, model, prompt))


def summarize_groups(df: DataFrame, keys: Sequence[str], text_col: str, order_by: Sequence[str], out_col: str,
                     count_col: str, n: int = 100, max_chars: int = 9000, seed: int = 0, sep: str = "; ",
                     summarize_each: bool = True, model: Model | None = None,
                     sample_cols: Sequence[str] | None = None, prompt: str | None = None,
                     row_prompt: str | None = None) -> DataFrame:
    """Samples at most ``n`` rows per group, optionally summarizes each, joins the texts
    with ``sep`` in ``order_by`` order, cuts them to ``max_chars`` characters and
    summarizes the result. Returns ``keys``, the summary and the sample size.

    A caller's model gets ``row_prompt`` before each row's text and ``prompt`` before each group's.
    The sample and the caps bound every group's text, so no group grows with the data.
    """
    sampled = sample_per_group(df, keys, n, seed, sample_cols)
    if summarize_each:
        sampled = sampled.withColumn(text_col, summary_column(text_col, model, row_prompt))
    grouped = sampled.groupBy(*keys).agg(ordered_texts(text_col, order_by).alias("_texts"),
                                         F.count(F.lit(1)).cast("bigint").alias(count_col))
    text = F.left(F.array_join("_texts", sep), F.lit(max_chars))
    return grouped.select(*keys, F.coalesce(summary_column(text, model, prompt), F.lit("")).alias(out_col), count_col)


def summarize_all(df: DataFrame, text_col: str, order_by: Sequence[str], out_col: str, sep: str = " ",
                  model: Model | None = None, prompt: str | None = None) -> DataFrame:
    """One summary of a whole column joined in order; exactly one row, never NULL.

    The column is gathered in one task, so it must be small, such as one text per group.
    """
    joined = string_agg_all(df, text_col, sep, order_by, "_text")
    return joined.select(F.coalesce(summary_column("_text", model, prompt), F.lit("")).alias(out_col))
