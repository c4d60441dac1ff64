"""From raw documents to training sequences, in five stages.

Texts of low quality and toxic texts go, lines that many documents share are
taken out, one document of each group of near copies stays, and what is left is
packed into windows of tokens. Every stage takes ``(spark, docs, tables_dir)``
and returns a DataFrame; its result is written as Parquet and read again as the
next one's ``docs``. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import corpus, toxicity
from tripflow.llm.batches import stored
from tripflow.llm.line_dedup import drop_shared_lines
from tripflow.llm.near_duplicates import near_duplicate_groups
from tripflow.llm.packing import pack_documents
from tripflow.llm.quality_classifier import score_quality
from tripflow.session import shared_dir


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less the rejected ids; rows without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scores = score_quality(docs, corpus.read(spark, tables_dir, "labels"))
    return _without(docs, scores.where("predicted = 0"))


def not_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not flag."""
    model = toxicity.train_toxicity(docs, corpus.read(spark, tables_dir, "labels"))
    flagged = toxicity.score_toxicity(docs, model).where("predicted = 1")
    return _without(docs, stored(flagged, "flagged"))


def without_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that others share; ``n_chars`` follows the text."""
    unused = max(docs.columns, key=len)  # a longer name is none of theirs
    counts = f"{unused}_lines", f"{unused}_dropped"
    found = drop_shared_lines(docs, f"{shared_dir(spark)}/tripflow", counts).select(*docs.columns)
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, and one of each set of repeated rows.

    Lines taken out before can leave many texts without words. Of equal ones, too, the one with the smallest id stays.
    Rows that share an id but not the text all stay, as do rows without an id or a text.
    """
    blank = r"doc_id IS NOT NULL AND text IS NOT NULL AND NOT text RLIKE '[^ \\t-\\r]'"
    first = F.min(F.struct("doc_id", *(c for c in docs.columns if c != "doc_id"))).alias("first")
    blanks = docs.where(blank).groupBy(F.col("text").alias("same")).agg(first).select("first.*").select(*docs.columns)
    docs = docs.where(f"NOT ({blank})")
    ids = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    repeated = stored(ids.where("n > 1"), "repeated-ids")
    again = docs.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    groups = near_duplicate_groups(docs)
    return _without(_without(docs, repeated).unionAll(again), groups.where("doc_id != group_id")).unionAll(blanks)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training windows of 4,096 tokens, one row per piece of a document."""
    return pack_documents(docs, corpus.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_quality),
    ("toxicity", not_toxic),
    ("line dedup", without_shared_lines),
    ("near duplicates", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = corpus.read(spark, tables_dir, "documents")
    folder = f"{shared_dir(spark)}/tripflow/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
