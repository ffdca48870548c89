"""The corpus operators applied to a folder of tables, with their usual settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.decontamination import find_contamination, items_digest
from tripkit.llm.embedding_duplicates import embedding_duplicates
from tripkit.llm.host_rules import judge_documents
from tripkit.llm.language import identify_languages, learn_languages
from tripkit.llm.licenses import NOTICES, scan_licenses
from tripkit.llm.near_duplicates import near_duplicates
from tripkit.llm.packing import pack
from tripkit.llm.personal_data import IDENTIFIER, KINDS, described, find_personal_data
from tripkit.llm.quality import learn_quality, score_quality
from tripkit.llm.repeated_passages import remove_repeated_passages
from tripkit.llm.token_counts import count_tokens
from tripkit.session import checkpoint_dir
from tripkit.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_fold(folds: int, id_col: str = "doc_id") -> Column:
    """A fixed fold for each id: the CRC-32 of its text form modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def kept_path(spark: SparkSession, name: str) -> str:
    """A path in the cluster's shared folder that later sessions find again; without one, this session's own."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{folder.rstrip('/')}/{name}"


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    found = near_duplicates(read_table(spark, folder, "documents"), width=4, percent=80)
    return found.withColumnRenamed("id", "doc_id")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of which 5 % of the words or more lie in 13-word windows of the benchmark."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.selectExpr("id AS doc_id", "n_words", "n_hit", "size(items) AS n_items", "items", "contaminated").select(
        "doc_id", "n_words", "n_hit", F.col("n_items").cast("long"), items_digest(F.col("items")).alias("items_sha256"),
        "contaminated",
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 byte-level tokens."""
    placed = pack(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), capacity=2048)
    return placed.withColumnRenamed("id", "doc_id")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per document in a lower-case vocabulary; contents counted in an earlier run are not encoded again."""
    cache = kept_path(spark, "token-counts")
    counted = count_tokens(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), cache)
    return counted.withColumnRenamed("id", "doc_id")


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of the same label linked at a cosine of 0.93."""
    return embedding_duplicates(read_table(spark, folder, "embeddings"), threshold=0.93).withColumnRenamed("id", "vec_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    held_out = id_fold(4) == 2
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select(
        F.col("id").alias("doc_id"), id_fold(4, "id").eqNullSafe(2).alias("held_out"),
        F.col("language").alias("lang_pred"), "score", "shares",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    learned = learn_quality(docs, read_table(spark, folder, "labels").where(id_fold(3) != 1))
    return score_quality(docs, learned).select(
        F.col("id").alias("doc_id"), id_fold(3, "id").eqNullSafe(1).alias("held_out"), "score", "predicted"
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of a document that is close to the notice of a common licence."""
    templates = spark.createDataFrame(NOTICES, "license string, notice string")
    return scan_licenses(read_table(spark, folder, "documents"), templates).withColumnRenamed("id", "doc_id")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: how many of each form, and where all of it stands."""
    base = {kind: kind for kind in KINDS}
    return find_personal_data(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(described(base), 256).alias("base_sha256"), described(base | {IDENTIFIER: "identifiers"}).alias("spans"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the 200-byte strings that also occur elsewhere."""
    cut = remove_repeated_passages(read_table(spark, folder, "documents"), length=200)
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")


def documents_by_host_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every text, and whether it and the source it comes from pass the quality rules."""
    return judge_documents(read_table(spark, folder, "documents"), host_col="source").select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.col("text_failed").alias("base_failed"), "kept", "host_failed",
    )
