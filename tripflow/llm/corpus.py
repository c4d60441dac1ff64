"""The corpus operators applied to a folder of corpus tables.

Each function takes ``(spark, tables_dir)``, reads the whole table it is for
and returns one row per document, page, piece or answer.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import language_id, toxicity
from tripflow.llm.line_dedup import drop_shared_lines
from tripflow.llm.near_duplicates import near_duplicate_groups
from tripflow.llm.packing import pack_documents
from tripflow.llm.page_text import extract_text
from tripflow.llm.phrases import mine_phrases
from tripflow.llm.piece_tokens import encode_documents
from tripflow.llm.quality_classifier import score_quality
from tripflow.llm.quality_rules import apply_rules
from tripflow.llm.tight_packing import pack_tightly
from tripflow.llm.vector_search import nearest_vectors
from tripflow.session import shared_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def part(of: int) -> Column:
    """A fixed share of the documents, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    vectors = read(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and rule verdict of every document."""
    found = apply_rules(read(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels."""
    labels = read(spark, tables_dir, "labels").where(part(4) != 2)
    found = score_quality(read(spark, tables_dir, "documents"), labels)
    return found.select("doc_id", (part(4) == 2).alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract_text(read(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = read(spark, tables_dir, "documents")
    model = language_id.train_languages(docs.where(part(5) != 0))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", (part(5) == 0).alias("held_out"), "lang_pred", "score", "typical")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into windows of 4,096 tokens, with a checksum of each piece."""
    found = pack_documents(read(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return found.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near copies of every document, and whether it stands for the group."""
    found = near_duplicate_groups(read(spark, tables_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("group_id"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = read(spark, tables_dir, "documents")
    model = toxicity.train_toxicity(docs, read(spark, tables_dir, "labels").where(part(3) != 1))
    found = toxicity.score_toxicity(docs, model)
    return found.select("doc_id", (part(3) == 1).alias("held_out"), "score", "predicted")


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's piece ids and of the text decoded from them."""
    found = encode_documents(read(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return found.select(
        "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and shared lines of every document, and a checksum of what is left."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = drop_shared_lines(docs, f"{shared_dir(spark)}/tripflow")
    return found.select(
        "doc_id",
        F.col("n_lines").cast("bigint").alias("n_lines"),
        F.col("n_dropped").cast("bigint").alias("n_dropped"),
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"),
    )


def tightly_packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents packed whole into few sequences of 4,096 tokens, with a checksum of each piece."""
    found = pack_tightly(read(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return found.select(
        "doc_id", F.col("piece").cast("int"), "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def language_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    return mine_phrases(read(spark, tables_dir, "documents"))
