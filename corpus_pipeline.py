"""Turns raw documents into packed training sequences, stage by stage.

Every stage works on all documents that the one before kept.  All but the last
return the columns of ``documents``; each result is written and read again, so a
lost executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabrisk.llm import line_dedup, packing, quality_model, queries, secret_scan, shingle_join
from cabrisk.session import run_dir

SECRET_MASK = "[secret]"


def with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` from documents whose text has changed, with its length in n_chars if there is one."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*(F.col(f"`{c}`") for c in docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents that the quality model scores too low."""
    labels = queries.table(spark, sf_dir, "labels")
    scored = quality_model.score(docs, quality_model.fit(docs, labels))
    return scored.filter(F.col("score") >= queries.LEAST_QUALITY).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group with four fifths of their five-word shingles in common.

    Rows with the same id and text count as one document, those with the same id and
    another text as two.  Rows without an id stay.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = shingle_join.similar_texts(keyed.select(F.col("_row").alias("doc_id"), "text"), words=5, percent=80)
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id").distinct()
    keyed = keyed.filter(F.col("doc_id").isNotNull())
    members = groups.join(keyed.select("_row", "doc_id").distinct(), "_row")
    firsts = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "_row")).alias("first")).select("first._row")
    kept = keyed.join(firsts, "_row").dropDuplicates(["_row"]).select(docs.columns)
    return kept.union(docs.filter(F.col("doc_id").isNull()))


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages that an earlier document has, and documents of which nothing else is left."""
    found = line_dedup.without_repeats(docs)
    left = (F.size("removed") == 0) | (F.trim(F.regexp_replace("text", r"\s+", " ")) != "")
    return with_text(docs, found.filter(left))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks passwords, keys and other secrets."""
    found = secret_scan.scan(docs, with_text=True)
    return with_text(docs, found.withColumn("text", secret_scan.masked(F.col("text"), F.col("secrets"), SECRET_MASK)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its token ids and its place in the training sequences."""
    pieces = packing.token_pieces(docs, queries.SEQUENCE_TOKENS, queries.SEQUENCE_END_ID)
    return packing.pack(pieces, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", remove_repeats),
    ("secret scan", mask_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the packed pieces."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = queries.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage={number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
