"""Token counts of documents, remembered by content across runs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripkit.llm.frequent import join_dealt
from tripkit.session import stored

#: Pieces of text whose counts a worker remembers, and the most bytes that one of them has.
REMEMBERED = 500_000
REMEMBERED_BYTES = 64


def count_tokens(
    docs: DataFrame, tokenizer: str, cache: str, id_col: str = "doc_id", text_col: str = "text", *, limit: int = 2048
) -> DataFrame:
    """The number of tokens of every document, encoding only contents not seen before.

    ``tokenizer`` is the path of a tokenizer file that drops white space; ``cache``
    is a table folder in the shared storage, made when missing. It holds one row per
    content and tokenizer version: both digests and the count. Contents that differ
    only in how much white space stands between words share a row. Distinct
    contents without a row are encoded, once however many copies there are, and
    appended. Returns one row per input row: ``id``, ``n_bytes``, ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens). Null texts count as empty.

    Two runs that append at the same time may store a content twice, with equal
    counts; reading ignores the repeats.
    """
    with open(tokenizer, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    text = F.coalesce(F.col(text_col), F.lit(""))
    squeezed = F.trim(F.regexp_replace(text, r"[ \t\n\r]+", " "))
    rows = docs.select(
        F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"),
        F.unhex(F.sha2(squeezed, 256)).alias("content"), text.alias("text"),
    )
    keys = stored(rows.drop("text"), "contents")
    contents = stored(keys.groupBy("content").agg(F.count("*").alias("uses")), "distinct-contents")
    known = _stored_counts(docs, cache, version)
    distinct = rows.groupBy("content").agg(F.min("text").alias("text"))
    if known is not None:
        # Few misses are sent to every task before the texts are grouped, so that known texts are never shuffled.
        misses = stored(contents.select("content").join(known, "content", "left_anti"), "misses")
        distinct = distinct.join(misses, "content", "left_semi")
    counted = distinct.mapInArrow(_counter(tokenizer), "content binary, n_tokens long")
    counted.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(cache)
    counts = contents.join(_stored_counts(docs, cache, version), "content")
    return join_dealt(keys, counts, ["content"], ["id"]).select(
        "id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def _stored_counts(docs: DataFrame, cache: str, version: str) -> DataFrame | None:
    """The cache's rows for this tokenizer version, or None where there is no cache yet."""
    try:
        rows = docs.sparkSession.read.schema("content binary, n_tokens long, version string").parquet(cache)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return rows.where(F.col("version") == version).groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> tuple[Tokenizer, dict[bytes, int]]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {}


def _counter(path: str):
    """Counts a text as the sum over its pieces between white space.

    No token of such a tokenizer reaches over white space, and most pieces come
    again and again, so each is encoded once and its count remembered.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = _tokenizer(path)
        for batch in batches:
            totals = []
            for first in range(0, len(batch), 500):
                pieces = [text.as_py().encode().split() for text in batch["text"].slice(first, 500)]
                fresh = list(set().union(*pieces).difference(known))
                if len(known) + len(fresh) > REMEMBERED:
                    known.clear()
                    fresh = list(set().union(*pieces))
                encoded = tokenizer.encode_batch_fast([p.decode() for p in fresh], add_special_tokens=False)
                known.update(zip(fresh, map(len, encoded), strict=True))
                totals += [sum(map(known.__getitem__, own)) for own in pieces]
                for piece in fresh:
                    if len(piece) > REMEMBERED_BYTES:
                        del known[piece]
            yield pa.RecordBatch.from_arrays([batch["content"], pa.array(totals, pa.int64())], names=["content", "n_tokens"])

    return count
