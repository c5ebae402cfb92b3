"""Named jobs over the text and vector tables; each takes (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabrisk.llm import (
    alignment,
    frequent_lines,
    host_reputation,
    inner_products,
    line_dedup,
    packing,
    posting_lists,
    quality_model,
    secret_scan,
    shingle_join,
    token_blocks,
    whitening,
    word_table,
)
from cabrisk.session import run_dir

#: Ids that mark the end of a document in the token files and in training sequences.
FILE_END_ID = 2
SEQUENCE_END_ID = 1
#: Tokens of a training sequence.
SEQUENCE_TOKENS = 4096


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    encoded = word_table.decode(word_table.encode(table(spark, sf_dir, "documents")))
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def token_file_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the corpus as compressed token blocks and checks every document read back from them."""
    path = run_dir(spark, "token_blocks")
    token_blocks.write_token_blocks(table(spark, sf_dir, "documents"), path, FILE_END_ID)
    return token_blocks.read_token_blocks(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    pieces = packing.token_pieces(table(spark, sf_dir, "documents"), SEQUENCE_TOKENS, SEQUENCE_END_ID)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces, SEQUENCE_TOKENS)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = table(spark, sf_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return posting_lists.nearest_vectors(vectors, vectors.filter(F.col("id") % 100 == 0), k=10)


def top_embedding_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty other vectors with the highest product with every twentieth vector, in 64ths."""
    vectors = table(spark, sf_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    weights = inner_products.whole_weights(vectors, 64)
    return inner_products.top_products(weights, weights.filter(F.col("id") % 20 == 0), k=20)


#: Verdicts fixed by hand, each for a domain and what lies below it, and for the start of a path.
SITE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: A host is blocked when its share of good pages is surely below this.
LEAST_GOOD_SHARE = 0.7


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allows or blocks every page, by rule or by its host's share of good pages.

    The number that ends a page's path names the document taken from it, whose
    quality label is the page's outcome.
    """
    pages = table(spark, sf_dir, "pages")
    document = F.regexp_extract("url", r"/([0-9]{1,18})(?:\.html|/)?(?:[?#].*)?$", 1).try_cast("bigint")
    labels = table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("good"))
    outcomes = pages.select("url", document.alias("doc_id")).join(labels, "doc_id").select("url", "good")
    return host_reputation.judge_pages(pages, outcomes, SITE_RULES, LEAST_GOOD_SHARE)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secret_scan.scan(table(spark, sf_dir, "documents").select("doc_id", "text"))
    forms = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, secret_scan.FORMS),
        F.sha2(secret_scan.listed(forms), 256).alias("base_sha256"),
        secret_scan.listed(F.col("secrets")).alias("spans"),
    )


#: Documents that score less are rejected.
LEAST_QUALITY = 0.7


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of all documents, from labels of three quarters of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    model = quality_model.fit(docs, table(spark, sf_dir, "labels").filter(~held_out))
    scored = quality_model.score(docs, model)
    passed = (F.col("score") >= LEAST_QUALITY).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", passed.alias("predicted"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    return line_dedup.without_repeats(table(spark, sf_dir, "documents").select("doc_id", "text"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that have nine tenths of their three-word shingles in common."""
    return shingle_join.similar_texts(table(spark, sf_dir, "documents"), words=3, percent=90)


#: Documents that must have a line for it to go.
FREQUENT_LINE_DOCS = 10


def documents_without_frequent_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that ten or more of them have: how many went, and a digest of the rest."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    found = frequent_lines.without_frequent_lines(docs, FREQUENT_LINE_DOCS)
    kept = F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256)
    return found.select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first four whitened components of every embedding, in 256ths."""
    vectors = table(spark, sf_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = whitening.whiten(vectors, scale=256, components=4).withColumnRenamed("id", "vec_id")
    return found.withColumn("deviation", F.col("deviation").try_cast("bigint"))


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, with how usual their links are."""
    aligned = alignment.align(table(spark, sf_dir, "documents"))
    digest = F.when(F.col("n_groups") == 0, "").otherwise(F.sha2("groups", 256))
    counted = alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    columns = ["doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"]
    return counted.select(*columns)
