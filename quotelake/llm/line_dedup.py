"""Drop lines that many documents repeat, such as menus, licence lines and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.codec import bind
from quotelake.llm.columns import WHITESPACE, lower_ascii
from quotelake.session import write_once


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_keys(text: Column, min_length: int) -> Column:
    """Hash of each line's trimmed, lower-cased form; null for a line that is too short to count."""

    def key(line: Column) -> Column:
        trimmed = F.btrim(line, F.lit(WHITESPACE))
        return F.when(F.char_length(trimmed) >= min_length, F.xxhash64(trimmed))

    return F.transform(_lines(lower_ascii(text)), key)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, min_length: int = 20, min_documents: int = 3) -> DataFrame:
    """Drop every line that ``min_documents`` documents hold, except in the largest ``doc_id`` holding it.

    Lines compare without outer whitespace and A-Z case; lines shorter than
    ``min_length`` characters always stay. Returns all columns of ``docs`` with
    ``text`` reassembled, and ``n_lines`` (before dropping) and ``n_dropped``,
    which replace columns of those names.

    Every row counts as a document. A null ``doc_id`` ranks below all others, and
    rows that share an id keep or lose a line together. A null text is one empty
    line and stays null. An empty table gives an empty table.

    Lines are compared by a 64-bit hash. Counts are combined before the shuffle,
    so a line in a third of all documents costs each task one row. The work grows
    in proportion to the lines of a text.
    """
    version = F.xxhash64("text")
    keys = write_once(spark, docs.select("doc_id", version.alias("version"), _line_keys(F.col("text"), min_length).alias("keys"))
                      .where(F.exists("keys", F.isnotnull)), "line-keys")
    # Written out, so that the join with it may split the rows of a very common line.
    repeated = write_once(spark, keys.select("doc_id", F.explode(F.array_distinct(F.array_compact("keys"))).alias("key")).groupBy("key")
                          .agg(F.count("*").alias("n"), F.max("doc_id").alias("last")).where(F.col("n") >= min_documents).select("key", "last"), "repeated-lines")
    # Rows that share id and text lose the same places, each once.
    places = (keys.select("doc_id", "version", F.posexplode("keys").alias("place", "key")).join(repeated, "key").where(~F.col("doc_id").eqNullSafe(F.col("last")))
              .groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).agg(F.array_sort(F.collect_set("place")).alias("_places")))
    joined = docs.join(places, F.col("doc_id").eqNullSafe(F.col("_id")) & (version == F.col("_version")), "left")
    n_lines, n_dropped = F.size(_lines(F.col("text"))), F.when(F.col("_places").isNull(), 0).otherwise(F.size("_places"))
    rest = bind(_lines(F.col("text")), lambda lines: bind(F.concat(F.array(F.lit(-1)), "_places", F.array(F.size(lines))), lambda ends: _between(lines, ends)))
    return (joined.withColumn("n_lines", n_lines.cast("long")).withColumn("n_dropped", n_dropped.cast("long"))
            .withColumn("text", F.when(F.col("_places").isNull(), F.col("text")).otherwise(rest))
            .select(*dict.fromkeys([*docs.columns, "n_lines", "n_dropped"])))


def _between(lines: Column, ends: Column) -> Column:
    """The lines that lie between the given places, joined."""
    runs = F.transform(F.slice(ends, F.lit(1), F.size(ends) - 1), lambda end, i: F.slice(lines, end + 2, F.get(ends, i + 1) - end - 1))
    return F.array_join(F.flatten(runs), "\n")
