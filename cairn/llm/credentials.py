"""Credentials in texts, including those whose parts mean little on their own.

Assignments of secrets, cloud access ids and long hexadecimal strings are always reported.
A user or client id, an endpoint or a random-looking string is a weak candidate: it is
reported only where a complementary part, that is, an identifier or an endpoint beside a
secret, ends or begins at most ``reach`` characters away. Overlapping parts don't count.

Linking the parts is a join of intervals within a document. It is evaluated in one sorted
pass over their ends with range frames, so a text with many parts never yields pairs of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.storage import unused

_VALUE = r"""["']?\x20*[:=]\x20*["']?"""
#: Pattern of each kind, in the order in which kinds at the same place are listed.
PATTERNS = {
    "assign": rf"(?i:password|passwd|secret|token|api_?key){_VALUE}[A-Za-z0-9+/_.=-]+",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "identifier": rf"\b(?i:client_?id|access_?key_?id|account|username|user|login){_VALUE}[A-Za-z0-9@_.-]{{3,}}",
    "endpoint": r"\b[a-z][a-z0-9+.-]{1,20}://[^\s\"'<>]{4,}",
    "random": r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}={0,2}",
}
PLAIN = ("assign", "access", "hex")
_SECRETS = ("assign", "hex", "random")
_IDENTIFIERS = ("access", "identifier", "endpoint")


def _matches(kind: str, text: Column) -> Column:
    """Array of (kind, number, gap before the match, match); empty where nothing matches."""
    pattern = F.lit(PATTERNS[kind])
    gaps = F.transform(F.split(text, PATTERNS[kind], -1), F.length)
    found = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"), gaps.alias("gap"))
    rows = F.transform(found, lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("number"), x["gap"].alias("gap"), x["match"].alias("match")))
    return F.when(text.rlike(PATTERNS[kind]), F.filter(rows, lambda x: x["match"].isNotNull())).otherwise(
        F.array().cast("array<struct<kind: string, number: int, gap: int, match: string>>"))


def _counts(kind: Column, match: Column) -> Column:
    """Whether a match is long or mixed enough for its kind."""
    value = F.regexp_extract(match, rf"^(?i:password|passwd|secret|token|api_?key){_VALUE}([A-Za-z0-9+/_.=-]+)$", 1)
    mixed = match.rlike("[0-9]") & match.rlike("[A-Z]") & match.rlike("[a-z]")
    return F.when(kind == "assign", F.length(value) >= 6).when(kind == "random", mixed).otherwise(True)


def find_credentials(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Adds ``spans`` to every row of ``docs`` (doc_id, text and others).

    ``spans`` is an array of (start, kind, end) in characters, end exclusive, by start and
    then by the order of kinds in ``PATTERNS``. It is empty for NULL texts and texts without
    credentials. Rows that agree in id and text get the same spans. An existing column of
    that name is replaced.
    """
    docs = docs.drop("spans")
    digest = F.xxhash64("text").alias("digest")
    rows = docs.select("doc_id", digest, F.explode(F.concat(*(_matches(k, F.col("text")) for k in PATTERNS))).alias("m"))
    in_order = Window.partitionBy("doc_id", "digest", "kind").orderBy("number")
    end = F.sum(F.col("gap") + F.length("match")).over(in_order)
    spans = rows.select("doc_id", "digest", "m.*").distinct().select(
        "doc_id", "digest", "kind", "match", end.alias("end")).where(_counts(F.col("kind"), F.col("match"))).select(
        "doc_id", "digest", "kind", (F.col("end") - F.length("match")).alias("start"), "end")

    text = Window.partitionBy("doc_id", "digest")
    before = text.orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    plain = F.col("kind").isin(*PLAIN)
    covered = F.coalesce(F.max(F.when(plain, F.col("end"))).over(before) > F.col("start"), F.lit(False))
    # Every part stands at its start, where it looks back for ends, and at its end, where it looks ahead for starts.
    edges = spans.withColumn("covered", covered).select("*", F.posexplode(F.array("start", "end")).alias("edge", "at"))

    def beside(kinds: tuple[str, ...]) -> Column:
        def any_at(edge: int, first: int, last: int) -> Column:
            return F.max(F.col("kind").isin(*kinds) & (F.col("edge") == edge)).over(text.orderBy("at").rangeBetween(first, last))

        return F.when(F.col("edge") == 0, any_at(1, -reach, 0)).otherwise(any_at(0, 0, reach))

    linked = ~F.col("covered") & F.when(F.col("kind") == "random", beside(_IDENTIFIERS)).otherwise(beside(_SECRETS))
    kept = edges.withColumn("kept", plain | linked).groupBy("doc_id", "digest", "kind", "start", "end").agg(
        F.max("kept").alias("kept")).where("kept")
    rank = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    listed = kept.groupBy("doc_id", "digest").agg(
        F.array_sort(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end"))).alias("found"))
    key, mark = unused(docs, "_id"), unused(docs, "_digest")
    listed = listed.select(F.col("doc_id").alias(key), F.col("digest").alias(mark), F.transform(
        "found", lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"))).alias("spans"))
    same = F.col("doc_id").eqNullSafe(F.col(key)) & (F.xxhash64("text") == F.col(mark))
    none = F.array().cast(listed.schema["spans"].dataType)
    return docs.join(listed, same, "left").select(*docs.columns, F.coalesce("spans", none).alias("spans"))
