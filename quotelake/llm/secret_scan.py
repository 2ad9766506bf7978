"""Find credentials in text and tell copied examples from live ones by who holds them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.session import write_once

VALUE = r"[A-Za-z0-9+/_.=-]+"
#: Kinds in their order and what each looks like: assignments to telling names, cloud access keys, long hexadecimal
#: strings, and other long tokens. The first three always count, the last only when a single owner holds it.
PATTERNS = {
    "assign": rf"""(?:(?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({VALUE})""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "key": r"[A-Za-z0-9_-]{24,}",
}
LEAST_VALUE = 6


def _matches(kind: str, text: Column) -> Column:
    """For each match of a kind: characters since the last one, its length, the hash of its value, and whether it counts."""
    pattern = PATTERNS[kind]

    def describe(match: Column) -> Column:
        value = F.regexp_extract(match, pattern, 1) if kind == "assign" else match
        valid = {"assign": F.char_length(value) >= LEAST_VALUE,
                 "key": match.rlike("[0-9].*[0-9].*[0-9]") & match.rlike("[a-z]") & match.rlike("[A-Z]")}.get(kind, F.lit(True))
        return F.struct(F.char_length(match).alias("length"), F.xxhash64(value).alias("value"), valid.alias("valid"))

    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.char_length(gap))
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), describe)
    return F.when(text.rlike(pattern), F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, match: F.struct(
        gap.alias("gap"), match.length.alias("length"), match.value.alias("value"), match.valid.alias("valid"))))


def scan_secrets(spark: SparkSession, docs: DataFrame, owner: str = "source", most_owners: int = 1) -> DataFrame:
    """Credentials of each text, as ``doc_id`` and ``spans``: an array sorted by start and kind.

    A span has ``start`` and ``end`` (characters, end exclusive), ``kind`` (its place in
    PATTERNS), ``owners`` and ``documents`` that hold the same value anywhere in ``docs``, and
    ``live``: at most ``most_owners`` hold it, in however many documents. Values that many owners
    hold are examples and placeholders. Tokens of the last kind stay only if live and outside other spans.

    One row per row of ``docs``. A null or empty text has no spans, and null owners are one
    owner. Only hashes of the values are written to scratch tables. Counts are combined
    before each shuffle, so a value in a third of all documents is no burden.
    """
    kinds = F.array(*(F.struct(F.lit(number).alias("kind"), _matches(kind, F.col("text")).alias("matches")) for number, kind in enumerate(PATTERNS)))
    scanned = write_once(spark, docs.select("doc_id", F.col(owner).alias("owner"), F.monotonically_increasing_id().alias("row"),
                                            F.filter(kinds, lambda kind: kind.matches.isNotNull()).alias("kinds")), "secret-matches")
    matches = (scanned.where(F.size("kinds") > 0).select("row", "owner", F.inline("kinds"))
               .select("row", "owner", "kind", F.posexplode("matches").alias("at", "match")).select("row", "owner", "kind", "at", "match.*"))
    before = Window.partitionBy("row", "kind").orderBy("at")
    placed = write_once(spark, matches.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before))
                        .withColumn("start", F.col("end") - F.col("length")).where("valid").select("row", "owner", "kind", "start", "end", "value"), "secret-spans")
    held = write_once(spark, placed.select("value", "owner", "row").distinct().groupBy("value", "owner").agg(F.count("*").alias("documents"))
                      .groupBy("value").agg(F.count("*").alias("owners"), F.sum("documents").alias("documents")), "secret-owners")
    live = F.col("owners") <= most_owners
    last = len(PATTERNS) - 1
    spans = (placed.join(held, "value").withColumn("live", live).where((F.col("kind") < last) | F.col("live")).groupBy("row")
             .agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "owners", "documents", "live"))).alias("spans")))
    # Base spans reach over a token if they share a character with it.
    base = F.filter("spans", lambda span: span.kind < last)
    kept = F.filter("spans", lambda span: (span.kind < last) | ~F.exists(base, lambda other: (other.start < span.end) & (span.start < other.end)))
    none = F.array().cast(spans.schema["spans"].dataType)
    return scanned.select("row", "doc_id").join(spans.select("row", kept.alias("spans")), "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))
