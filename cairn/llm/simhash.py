"""SimHash fingerprints of whole texts, and search for fingerprints within a Hamming radius.

Every distinct word votes with its hash on each of 128 bits, weighted by its length, since
long words say more about a text than short ones. Texts that share most of their words
agree in most bits. Everything runs as built-in SQL functions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, MapType, StructType, VariantType

from cairn.llm.storage import Workspace

BITS = 128
_LOOSE = (ArrayType, DoubleType, FloatType, MapType, StructType, VariantType)
_LANES = 0x0000000100000001  # two counters of 32 bits in a long
_DIGITS = BITS // 4
_BLOCKS = 4
_WIDTH = BITS // _BLOCKS
#: Different texts mostly differ in 38 bits or more, copies with few changed words in about ten (measured).
NEAR = 11


def fingerprints(df: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``df`` with ``fingerprint``, 32 hexadecimal digits, in place of the text.

    Words stand between blanks; case doesn't matter. NULL and blank texts get zeros. Every
    row is kept, repeated ones included; an existing ``fingerprint`` is replaced. Only the
    other columns are shuffled, one row for each text.
    """
    others = [c for c in df.columns if c not in (text, "fingerprint")]
    # Simple values are grouped by, since carrying them as aggregates would sort all words.
    loose = [c for c in others if isinstance(df.schema[c].dataType, _LOOSE)]
    keys = {c: f"key{i}" for i, c in enumerate(others) if c not in loose}
    carried = ["loose"] if loose else []
    numbered = df.select(F.monotonically_increasing_id().alias("row"), *(F.col(f"`{c}`").alias(k) for c, k in keys.items()),
                         *(F.struct(*(f"`{c}`" for c in loose)).alias(c) for c in carried), F.lower(text).alias("text"))
    kept = ["row", *keys.values(), *carried]
    words = numbered.select(*kept, F.explode_outer(F.array_distinct(F.split("text", r"[\x20\x09-\x0D]+"))).alias("word"))
    weight = F.least(F.length(F.coalesce("word", F.lit(""))), F.lit(12)).cast("long")
    votes = words.select(*kept, weight.alias("weight"), F.xxhash64("word").alias("h0"),
                         F.xxhash64("word", F.lit(1)).alias("h1"))
    sums = [F.sum(F.col("weight") * F.shiftrightunsigned(f"h{half}", i).bitwiseAND(F.lit(_LANES))).alias(f"s{half}_{i}")
            for half in (0, 1) for i in range(32)]
    counted = votes.groupBy("row", *keys.values()).agg(*(F.first(c).alias(c) for c in carried), F.sum("weight").alias("total"), *sums)

    def digits(half: int, lane: int) -> Column:
        votes_for = (F.shiftrightunsigned(f"s{half}_{i}", 32 * lane).bitwiseAND(F.lit(0xFFFFFFFF)) for i in range(32))
        ones = F.concat(*(F.when(v * 2 > F.col("total"), "1").otherwise("0") for v in votes_for))
        return F.lpad(F.conv(ones, 2, 16), 8, "0")

    fingerprint = F.concat(*(digits(half, lane) for half in (0, 1) for lane in (0, 1)))
    return counted.select(*((F.col(keys[c]) if c in keys else F.col("loose")[c]).alias(c) for c in others),
                          fingerprint.alias("fingerprint"))


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    parts = []
    for start in range(1, _DIGITS, 8):
        x, y = (F.conv(F.substring(c, start, 8), 16, 10).cast("long") for c in (a, b))
        parts.append(F.bit_count(x.bitwiseXOR(y)))
    return sum(parts[1:], parts[0])


def likeness(a: Column, b: Column) -> Column:
    """Share of bits in which two fingerprints agree, from 0 to 1."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def within_radius(queries: DataFrame, table: DataFrame, radius: int = NEAR) -> DataFrame:
    """All (query, fingerprint, distance) with fingerprints of both tables that differ in at most ``radius`` bits.

    Fingerprints are cut into four blocks, which share out radius + 1 differing bits. With
    fewer bits than that, one block at least differs in fewer than its share. So the table is
    keyed by its blocks, and each query by all values so near to its own, which finds every match.
    Equal fingerprints are searched once; join the result back to reach all rows.
    """
    shares = [(radius + 1 + i) // _BLOCKS for i in range(_BLOCKS)]
    changes = [[sum(1 << bit for bit in bits) for n in range(min(share, _WIDTH + 1)) for bits in combinations(range(_WIDTH), n)]
               for share in shares]
    work = Workspace(queries.sparkSession, "near-fingerprints")

    def distinct(df: DataFrame) -> DataFrame:
        return df.select("fingerprint").where("fingerprint IS NOT NULL").distinct()

    def block(i: int) -> Column:
        digits = _WIDTH // 4
        return F.conv(F.substring("fingerprint", i * digits + 1, digits), 16, 10).cast("long").bitwiseOR(F.lit(i << _WIDTH))

    wanted = work.store(distinct(queries).select(F.monotonically_increasing_id().alias("number"), F.col("fingerprint").alias("query")))
    by_query = wanted.withColumnRenamed("query", "fingerprint").select("number", F.explode(F.array(*(
        F.struct(block(i).alias("block"), F.lit(near).cast("array<long>").alias("changes")) for i, near in enumerate(changes)))).alias("x"))
    keys = by_query.select("number", F.col("x.block").alias("block"), F.explode("x.changes").alias("change")).select(
        "number", F.col("block").bitwiseXOR(F.col("change")).alias("key"))
    entries = distinct(table).select("fingerprint", F.explode(F.array(*map(block, range(_BLOCKS)))).alias("key"))
    # The keys outnumber the queries by far, so they are never broadcast.
    met = entries.join(keys.hint("merge"), "key").select("number", "fingerprint").distinct()
    apart = distance(F.col("query"), F.col("fingerprint"))
    return met.join(wanted, "number").select("query", "fingerprint", apart.alias("distance")).where(F.col("distance") <= radius)
