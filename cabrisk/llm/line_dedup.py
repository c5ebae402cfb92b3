"""Removes passages, lines and sentences that an earlier document already has.

Passages of at least PASSAGE_WORDS words go wherever they start and end.  Of every
GRAM_WORDS starts of word runs in a row, the run with the smallest digest is an
anchor, so equal passages have an anchor in common.  From there the words on both
sides are compared with those of the first copy.

Shorter repeats go if they are whole sentences or lines.  A text is cut into units after every line break and sentence end.  Units are
compared by a digest of their words in lower case.  The first document by id keeps
a repeated unit; later ones lose it if the repeated units in a row there have at
least RUN_WORDS words together, so short phrases that people just happen to share
stay.  Units of under UNIT_WORDS words are never compared and go with the repeated
units around them.

A null or empty text stays as it is.  Rows with the same id and text count as one
document.  An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cabrisk.llm.shingle_join import mixed
from cabrisk.session import run_dir

UNIT = re.compile(r"[^.!?\n]*[.!?\n]|[^.!?\n]+$")
WORD = re.compile(r"\S+")
#: Words of a unit that is compared, and of a row of repeated units that is removed.
UNIT_WORDS = 4
RUN_WORDS = 20
#: Words of a passage that is removed wherever it starts, and of an anchor: two anchors' words less one fit into it.
PASSAGE_WORDS, GRAM_WORDS = 51, 26

SPANS = "array<struct<start:int,end:int>>"


def known(docs: DataFrame) -> DataFrame:
    """doc_id, version (of the text) and text of the rows that have an id and a text."""
    filled = docs.filter(F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    return filled.select("doc_id", F.hash("text").alias("version"), "text")


def units(docs: DataFrame) -> DataFrame:
    """Units of every text: doc_id, version (of the text), place (in the text), start, end, words and digest."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                for key, version, text in batch.iloc[at : at + 500].itertuples(index=False):
                    place = 0
                    for unit in UNIT.finditer(text):
                        words = unit[0].lower().split()
                        if len(words) >= UNIT_WORDS:
                            digest = xxhash.xxh3_64_intdigest(" ".join(words)) - 2**63
                            rows.append((key, version, place, unit.start(), unit.end(), len(words), digest))
                            place += 1
                yield pd.DataFrame(rows, columns=["doc_id", "version", "place", "start", "end", "words", "digest"])

    return known(docs).mapInPandas(
        cut, "doc_id bigint, version int, place int, start int, end int, words int, digest bigint"
    )


def word_digests(text: str) -> np.ndarray:
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def anchor_places(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words of a text's anchors, and the anchors' digests."""
    if len(words) < PASSAGE_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    count = len(words) - GRAM_WORDS + 1
    grams = np.zeros(count, np.uint64)
    for i in range(GRAM_WORDS):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + words[i : count + i]
    grams = mixed(grams)
    least = np.lib.stride_tricks.sliding_window_view(grams, GRAM_WORDS).argmin(axis=1)
    places = np.unique(least + np.arange(len(least)))
    return places, grams[places].view(np.int64)


def anchors(docs: DataFrame) -> DataFrame:
    """Anchors of every text: doc_id, version, place (of the first word) and digest."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                found = [anchor_places(word_digests(text)) for text in part["text"]]
                counts = [len(places) for places, _ in found]
                yield pd.DataFrame(
                    {
                        "doc_id": np.repeat(part["doc_id"].to_numpy(), counts),
                        "version": np.repeat(part["version"].to_numpy(), counts),
                        "place": np.concatenate([places for places, _ in found]),
                        "digest": np.concatenate([digests for _, digests in found]),
                    }
                )

    return known(docs).mapInPandas(find, "doc_id bigint, version int, place int, digest bigint")


def later_copies(found: DataFrame) -> DataFrame:
    """Rows whose digest an earlier document or place has too, with the first of these."""
    spark = found.sparkSession
    where = F.struct("doc_id", "version", "place")
    # Only digests met more than once are written; they are joined from there, so a common one can be split.
    folder = run_dir(spark, "line_dedup")
    shared = found.groupBy("digest").agg(F.min(where).alias("first"), F.max(where).alias("last"))
    shared.filter("first != last").select("digest", "first").write.parquet(folder)
    shared = spark.read.parquet(folder)
    return found.join(shared, "digest").filter(where != F.col("first")).dropDuplicates(["doc_id", "version", "place"])


def surroundings(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Digests of the words before and after runs of words (doc_id, version, from, to), nearest first.

    ``starts`` and ``ends`` are the places in the text where the run starts and ends
    if it takes in none, one, two and more of them.
    """
    wanted = runs.distinct().groupBy("doc_id", "version").agg(F.collect_list(F.struct("from", "to")).alias("runs"))

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, version, text, own in batch[["doc_id", "version", "text", "runs"]].itertuples(index=False):
                words = word_digests(text).view(np.int64)
                spans = np.array([m.span() for m in WORD.finditer(text)])
                for run in own:
                    a, b = run["from"], run["to"]
                    low, high = max(0, a - GRAM_WORDS), b + GRAM_WORDS
                    rows.append((key, version, a, b, words[low:a][::-1], words[b:high], spans[low : a + 1, 0][::-1], spans[b - 1 : high, 1]))
            yield pd.DataFrame(rows, columns=["doc_id", "version", "from", "to", "before", "after", "starts", "ends"])

    schema = "doc_id bigint, version int, from int, to int, before array<bigint>, after array<bigint>, starts array<int>, ends array<int>"
    return known(docs).join(wanted, ["doc_id", "version"]).mapInPandas(look, schema).dropDuplicates(["doc_id", "version", "from", "to"])


def equal_at_start(a: str, b: str) -> Column:
    """How many elements two arrays have in common before they differ."""
    differ = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), False)
    return F.when(differ == 0, F.size(a)).otherwise(differ - 1).cast("int")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, version, start and end of passages of PASSAGE_WORDS words or more that an earlier place has too."""
    same = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("version") == F.col("first.version"))
    # In one text, a copy starts after the first one's end.
    copies = later_copies(anchors(docs)).filter(~same | (F.col("place") >= F.col("first.place") + GRAM_WORDS))
    copies = copies.select(
        "doc_id", "version", "place", F.col("first.doc_id").alias("first_id"), F.col("first.version").alias("first_version"),
        (F.col("place") - F.col("first.place")).alias("shift"),
    )
    alike = ["doc_id", "version", "first_id", "first_version", "shift"]
    in_copy = Window.partitionBy(alike).orderBy("place")
    gap = F.coalesce(F.col("place") - F.lag("place").over(in_copy) > GRAM_WORDS, F.lit(True))
    runs = copies.withColumn("gap", gap.cast("int")).withColumn("run", F.sum("gap").over(in_copy))
    runs = runs.groupBy(*alike, "run").agg(F.min("place").alias("from"), (F.max("place") + GRAM_WORDS).alias("to"))
    folder = run_dir(docs.sparkSession, "line_dedup")
    runs.drop("run").write.parquet(folder)
    runs = docs.sparkSession.read.parquet(folder)

    place = ["doc_id", "version", "from", "to"]
    firsts = runs.select(F.col("first_id").alias("doc_id"), F.col("first_version").alias("version"), (F.col("from") - F.col("shift")).alias("from"), (F.col("to") - F.col("shift")).alias("to"))
    # Written, so that the text is read once for both sides and a common first copy can be split in the join.
    folder = run_dir(docs.sparkSession, "line_dedup")
    surroundings(docs, runs.select(place).union(firsts)).write.parquet(folder)
    around = docs.sparkSession.read.parquet(folder)
    first = around.select(
        F.col("doc_id").alias("first_id"), F.col("version").alias("first_version"), F.col("from").alias("first_from"), F.col("to").alias("first_to"),
        F.col("before").alias("first_before"), F.col("after").alias("first_after"),
    )
    runs = runs.withColumn("first_from", F.col("from") - F.col("shift")).withColumn("first_to", F.col("to") - F.col("shift"))
    runs = runs.join(around, place).join(first, ["first_id", "first_version", "first_from", "first_to"])
    one_text = (F.col("doc_id") == F.col("first_id")) & (F.col("version") == F.col("first_version"))
    room = F.when(one_text, F.greatest(F.lit(0), F.col("from") - F.col("first_to"))).otherwise(GRAM_WORDS)
    runs = runs.withColumn("more", F.least(equal_at_start("before", "first_before"), room)).withColumn("on", equal_at_start("after", "first_after"))
    runs = runs.select(
        "doc_id", "version", (F.col("from") - F.col("more")).alias("from"), (F.col("to") + F.col("on")).alias("to"),
        F.get("starts", F.col("more")).alias("start"), F.get("ends", F.col("on")).alias("end"),
    )
    joined = united(runs, "from", "to").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), (F.max("to") - F.min("from")).alias("words")
    )
    return joined.filter(F.col("words") >= PASSAGE_WORDS).select("doc_id", "version", "start", "end")


def united(spans: DataFrame, start: str, end: str) -> GroupedData:
    """Spans of each text grouped so that those that touch or overlap are together."""
    in_text = Window.partitionBy("doc_id", "version").orderBy(start, end)
    before = F.max(end).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    apart = spans.withColumn("apart", F.coalesce(F.col(start) > before, F.lit(True)).cast("int"))
    return apart.withColumn("group", F.sum("apart").over(in_text.rowsBetween(Window.unboundedPreceding, 0))).groupBy("doc_id", "version", "group")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, version and the spans of every document that an earlier one (or an earlier place) has too."""
    later = later_copies(units(docs))
    in_text = Window.partitionBy("doc_id", "version").orderBy("place")
    runs = later.withColumn("run", F.col("place") - F.row_number().over(in_text))
    spans = runs.groupBy("doc_id", "version", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words")
    )
    spans = spans.filter(F.col("words") >= RUN_WORDS).select("doc_id", "version", "start", "end")
    return (
        united(spans.union(repeated_passages(docs)), "start", "end")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id", "version")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("removed"))
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages, and ``removed``: their spans in the text as it was."""
    spans = repeated_spans(docs).withColumnsRenamed({"doc_id": "_doc", "version": "_version"})
    keyed = docs.join(spans, (F.col("doc_id") == F.col("_doc")) & (F.hash("text") == F.col("_version")), "left")

    def keep(seen, span):
        between = F.substring(F.col("text"), seen["at"] + 1, span["start"] - seen["at"])
        return F.struct(span["end"].alias("at"), F.concat(seen["kept"], between).alias("kept"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))
    rest = lambda seen: F.concat(seen["kept"], F.substring(F.col("text"), seen["at"] + 1, F.length("text")))
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.aggregate("removed", begin, keep, rest))
    columns = [text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return keyed.select(*columns, F.coalesce("removed", F.array().cast(SPANS)).alias("removed"))
