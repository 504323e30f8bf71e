"""Removing lines or paragraphs that repeat across a corpus, and sentences within them.

Units are compared by a digest of their words, so blanks and the case of A-Z don't matter.
The occurrence in the document with the smallest id, and there the first, stays. A line that
doesn't repeat as a whole may still hold sentences that do. Neighbouring units that repeat are
one passage, even if they first occurred in different documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType, StructType

from cairn.llm.storage import Workspace, unused
from cairn.llm.words import pieces
from cairn.session import ship_package

SENTENCES, CLAUSES = ".!?…", ".!?…,;:"


def _next_part(marks: str) -> re.Pattern:
    """Where a part of a line ends and another follows: behind one of the marks and the blanks, if its script has any."""
    return re.compile(rf"""(?:[{marks}]["')\]»”’]*[\x20\x09-\x0D]+|[。！？｡][」』”’）]*[\x20\x09-\x0D]*)(?=[^\x20\x09-\x0D])""")


def _unit_finder(separator: str, min_words: int, marks: str) -> Callable:
    part_end = _next_part(marks)

    def units(text: str) -> Iterator[tuple[int, int, int, bool, int, bytes]]:
        """(start, end, start of what follows, whether it is a whole line, words, digest) of lines and their sentences."""
        lines, at = [], 0
        for line in text.split(separator):
            if line.encode().strip():
                lines.append((at, line))
            at += len(line) + len(separator)
        for (at, line), after in zip(lines, [*(start for start, _ in lines[1:]), -1]):
            cuts = [0, *(m.end() for m in part_end.finditer(line)), len(line)]
            found = [(0, len(line), after, True)]
            if len(cuts) > 2:
                found += [(a, b, at + b if b < len(line) else after, False) for a, b in zip(cuts, cuts[1:])]
            for start, end, following, whole in found:
                words = line[start:end].encode().lower().split()
                if len(words) >= min_words:
                    yield at + start, at + end, following, whole, len(words), xxhash.xxh3_128_digest(b" ".join(words))

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.binary()]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows, found = [], []
            for row, text in enumerate(batch.column("text")):
                for unit in units(text.as_py() or ""):
                    rows.append(row)
                    found.append(unit)
            columns = zip(*found) if found else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), *map(pa.array, columns, kinds)],
                ["doc_id", "start", "end", "after", "whole", "words", "digest"])

    return find


def repeated_units(docs: DataFrame, separator: str = "\n", min_words: int = 1, passage_words: int = 1,
                   marks: str = SENTENCES) -> DataFrame:
    """Every passage of ``docs`` (doc_id, text) that occurred before, with its offsets in characters.

    A passage is an unbroken run of lines, or of parts of lines that don't repeat as a whole, each
    of which occurred before; its parts may come from several documents. Columns: doc_id,
    start, end (exclusive), first_doc_id and first_start, where its first
    part first occurred. Every unit that isn't blank counts; ``min_words`` can leave out units and
    ``passage_words`` passages with fewer words. Parts of lines end at ``marks``: sentences, or with
    ``CLAUSES`` shorter ones, which reach nearer to where a passage begins and ends. NULL texts and rows with
    a NULL id have no units; rows with equal id and text are one document.
    """
    ship_package(docs.sparkSession)
    schema = StructType([docs.schema["doc_id"]]).add("start", LongType()).add("end", LongType()).add(
        "after", LongType()).add("whole", BooleanType()).add("words", LongType()).add("digest", BinaryType())
    units = docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(_unit_finder(separator, min_words, marks), schema)
    first = units.groupBy("digest").agg(F.min(F.struct("doc_id", "start", "after")).alias("first"), F.count("*").alias("n")).where(
        "n > 1").drop("n")
    # Joined as a stored table, so that the rows of a very common unit can be split over tasks.
    first = Workspace(docs.sparkSession, "repeated-units").store(first)
    later = units.join(first, "digest").where(F.struct("doc_id", "start") != F.struct("first.doc_id", "first.start")).drop(
        "digest").repartition("doc_id").distinct()

    in_text = Window.partitionBy("doc_id").orderBy("start", F.desc("whole"))
    line_end = F.max(F.when(F.col("whole"), F.col("end"))).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    # A repeated line stands for its sentences.
    shown = later.withColumn("line_end", line_end).where("whole OR line_end IS NULL OR line_end <= start")
    goes_on = F.lag("after").over(in_text) == F.col("start")
    passages = shown.withColumn("begins", F.when(goes_on, 0).otherwise(1)).withColumn("passage", F.sum("begins").over(in_text))
    return passages.groupBy("doc_id", "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"),
        F.min_by("first", "start").alias("first")).where(F.col("words") >= passage_words).select(
        "doc_id", "start", "end", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start"))


def remove_repeated_units(docs: DataFrame, separator: str = "\n", min_words: int = 1) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``removed``: their (start, end) in the old text.

    An existing column ``removed`` is replaced. It is NULL where nothing was cut.
    """
    key = unused(docs, "_id")
    cuts = repeated_units(docs, separator, min_words).groupBy(F.col("doc_id").alias(key)).agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("removed"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, removed: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, removed):
            kept, at = [], 0
            for span in spans:
                start, end = span["start"], span["end"]
                kept.append(text[at:start])
                whole_lines = text.endswith(separator, 0, start) or start == 0
                at = end + len(separator) if whole_lines and text.startswith(separator, end) else end
            out.append("".join([*kept, text[at:]]))
        return pd.Series(out, dtype=object)

    joined = docs.drop("removed").join(cuts, F.col("doc_id") == F.col(key), "left").drop(key)
    clean, repeated = joined.where("removed IS NULL"), joined.where("removed IS NOT NULL")
    return clean.unionByName(repeated.withColumn("text", cut("text", "removed")))
