"""Removes lines that many documents have, such as menus, notices and licence lines.

Every text is cut at line feeds.  Lines are compared without the white space around
them and with A-Z in lower case, by two 64-bit hashes.  Counting takes each line of
a document once and combines counts before the shuffle; what is shuffled is hashes
and positions, never text, so a line that a third of all documents have costs no
more than others.  Each text is then put together again from the positions that stay.

A null or empty text is one empty line.  Rows with the same id count as one document,
whatever their texts; rows without an id count as one document too.  An empty table
gives no rows.  A long text needs room for its own lines in one task.  Columns of
``docs`` named like the results are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space at the ends of a line that does not count.
BLANKS = " \t\n\x0b\x0c\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What equal lines have in common."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), CAPITALS, SMALL)


def placed_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """Hashes of every line that is long enough, with its document and position."""
    cut = docs.select("doc_id", F.hash("text").alias("version"), F.posexplode(lines(F.col("text"))).alias("place", "line"))
    keyed = cut.select("doc_id", "version", "place", line_key(F.col("line")).alias("key")).filter(F.length("key") >= least_chars)
    return keyed.select("doc_id", "version", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def without_frequent_lines(docs: DataFrame, least_docs: int, least_chars: int = 1) -> DataFrame:
    """``docs`` without the lines whose key has ``least_chars`` characters or more and is in ``least_docs`` documents or more.

    Adds n_lines (before) and n_dropped.
    """
    placed = placed_lines(docs.select("doc_id", "text"), least_chars)
    # Nulls are left out of a distinct count, so documents without an id need a value.
    document = F.struct("doc_id")
    frequent = placed.groupBy("h1", "h2").agg(F.count_distinct(document).alias("n")).filter(F.col("n") >= least_docs)
    dropped = (
        placed.join(frequent.select("h1", "h2"), ["h1", "h2"])
        .groupBy(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"))
        .agg(F.collect_set("place").alias("_dropped"))
    )

    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"), F.col("text").alias("_text"))
    found = rows.join(dropped, F.col("_id").eqNullSafe(F.col("_doc")) & (F.hash("_text") == F.col("_version")), "left")

    def kept(parts: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(parts["lines"]) - 1), parts["dropped"])
        return F.array_join(F.transform(places, lambda i: F.get(parts["lines"], i)), "\n")

    # The lines are an array's only element, so that they are cut once and not for every position.
    held = F.array(F.struct(lines(F.col("_text")).alias("lines"), F.col("_dropped").alias("dropped")))
    text = F.when(F.col("_dropped").isNull(), F.col("_text")).otherwise(F.get(F.transform(held, kept), F.lit(0)))
    results = {
        "text": text,
        "n_lines": F.size(lines(F.col("_text"))).cast("bigint"),
        "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("bigint"),
    }
    columns = [results[c].alias(c) if c in results else F.col(f"_row.`{c}`") for c in docs.columns]
    return found.select(*columns, *(v.alias(c) for c, v in results.items() if c not in docs.columns))
