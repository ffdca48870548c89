"""From raw documents to packed training sequences.

Each stage reads what the one before it kept. ``run`` writes every stage's result
to the session's shared folder, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.decontamination import find_contamination
from tripkit.llm.language import UNDETERMINED, has_letter, identify_languages, learn_languages
from tripkit.llm.near_duplicates import near_duplicates
from tripkit.llm.packing import pack
from tripkit.llm.personal_data import mask_personal_data
from tripkit.llm.queries import tokenizer_file
from tripkit.session import stored
from tripkit.sources.tables import read_table


#: The whole row, or a key of its own, which tells rows apart that share an id or have none.
ROW = "_row"


def _whole(docs: DataFrame) -> DataFrame:
    """Texts with the row they belong to, which an operator hands on, so that no text is joined again."""
    return docs.select(F.struct(*docs.columns).alias(ROW), "text")


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a letter in them; those that name no language get the one that their words tell.

    Where no document names its language there is nothing to learn from, and none gets one.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(has_letter("text"))
    told = identify_languages(_whole(docs), model, ROW).where(F.col("language") != UNDETERMINED)
    columns = {c: F.col("id")[c] for c in docs.columns} | {"lang": F.coalesce(F.col("id")["lang"], "language")}
    return told.select(*(column.alias(c) for c, column in columns.items()))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles: the one with the smallest id."""
    rows = stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")
    found = near_duplicates(rows, ROW, width=5, percent=80).join(rows.select("doc_id", F.col(ROW).alias("id")), "id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "id"))
    kept = stored(found.groupBy("component_id").agg(first.alias("first")).select(F.col("first.id").alias(ROW)), "kept")
    # The only join of the texts. The keys grow with the corpus, so they are never sent to every task.
    return rows.join(kept.hint("merge"), ROW, "left_semi").drop(ROW)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than 5 % of the words are passages of the benchmark."""
    found = find_contamination(_whole(docs), read_table(spark, folder, "benchmark"), ROW)
    return found.where("NOT contaminated").select("id.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with masks in place of personal data."""
    masked = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document in training sequences of 2048 tokens."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", with_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
