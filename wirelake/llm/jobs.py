"""Training-data jobs over a dataset folder: each applies one operator to its
whole table and returns one row per document, vector or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelake.llm import (
    bpe_automaton,
    byte_bpe,
    html_text,
    line_dedup,
    near_dup,
    packing,
    page_layouts,
    substring_dedup,
    token_count,
    top_k,
    toxicity,
    vector_dedup,
)

#: Documents over this many tokens don't fit a short context.
TOKEN_LIMIT = 512


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document, and which one to keep."""
    found = near_dup.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the limit."""
    found = token_count.count_tokens(table(spark, folder, "documents"))
    return found.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of 50 words or more that an
    earlier document has are gone, as a hash of the words left."""
    found = substring_dedup.cut_passages(table(spark, folder, "documents"))
    words = F.btrim(F.regexp_replace("text", r"[ \t-\r]+", " "), F.lit(" "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document's tokens in sequences of 4096."""
    found = packing.packed_documents(table(spark, folder, "documents"))
    return found.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a fifth of the ids is never learned from."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    lexicon = toxicity.train(documents, labels.where(~held_out))
    found = toxicity.score(documents.select("doc_id", "text"), lexicon)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document and the text they decode to, as hashes."""
    found = bpe_automaton.decode(bpe_automaton.encode(table(spark, folder, "documents")))
    return found.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def byte_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level token ids of each document and the bytes they decode to, as hashes."""
    found = byte_bpe.decode(byte_bpe.encode(table(spark, folder, "documents")))
    return found.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return top_k.top_inner_products(table(spark, folder, "embeddings"), "vec_id % 50 = 0")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without lines and runs of lines that occurred before."""
    found = line_dedup.without_repeated_lines(table(spark, folder, "documents"))
    return found.select("doc_id", "text")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each vector, and which one to keep."""
    return vector_dedup.near_duplicate_vectors(table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page and its length."""
    model = html_text.train(page_layouts.labelled_pages(600))
    found = html_text.extract_text(table(spark, folder, "pages").select("page_id", "url", "html"), model)
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
