"""A text quality classifier: logistic regression on hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm import wordcodes

#: Weights are kept in a table of so many entries; n-grams share entries by their hash.
FEATURES = 1 << 18

_MARKS = wordcodes.NOT_SPACE & ~wordcodes.ALPHANUMERIC


@dataclass
class QualityModel:
    """One weight per hashed n-gram, and the score of a text without any."""

    weights: np.ndarray
    bias: float


def learn_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", *,
    sample_rows: int = 12_000, shards: int = 4, passes: int = 3,
) -> QualityModel:
    """Learn to tell texts labelled 1 from those labelled 0.

    At most ``sample_rows`` labelled rows are used, chosen by a hash of their id.
    They are dealt to ``shards`` tasks; each follows the regularised leader over its
    texts, and the weights of all are averaged. Rows with a null label, id or text
    teach nothing; without any other rows every text scores one half.
    """
    usable = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = usable.where("id IS NOT NULL").orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    sample = texts.join(F.broadcast(chosen), "id").withColumn("shard", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(shards)))

    def follow(members: pa.Table) -> pa.Table:
        members = members.sort_by("id").combine_chunks()
        weights, bias = follow_the_leader(members["text"].combine_chunks(), members["label"].to_numpy(), passes)
        used = np.flatnonzero(weights)
        return pa.table({"feature": np.append(used, -1), "weight": np.append(weights[used], bias)})

    learned = sample.select("shard", "id", "text", "label").groupBy("shard").applyInArrow(follow, "feature long, weight double")
    total = learned.groupBy("feature").agg(F.sum("weight").alias("weight")).toPandas()
    trained = max(1, sample.select("shard").distinct().count())
    weights = np.zeros(FEATURES + 1, np.float32)
    weights[total["feature"].to_numpy(np.int64)] = total["weight"].to_numpy(np.float64) / trained
    return QualityModel(weights[:-1], float(weights[-1]))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability, from the whole text alone, that a document would be labelled 1.

    Returns ``id``, ``score`` and ``predicted`` (1 from a score of one half). Null
    and empty texts have the score that the model gives before it sees a word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for first, features, bounds in _features(batch["text"]):
                sums = np.concatenate(([0.0], np.cumsum(model.weights[features], dtype=np.float64)))
                z = model.bias + np.diff(sums[bounds]) * _scale(bounds)
                yield pa.RecordBatch.from_arrays([batch["id"].slice(first, len(z)), pa.array(_chance(z))], names=["id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double").withColumn("predicted", F.expr("int(score >= 0.5)"))


def _chance(z):
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def _scale(bounds: np.ndarray) -> np.ndarray:
    """An n-gram counts with its number of occurrences over the root of all n-grams of the text."""
    return 1 / np.sqrt(np.maximum(np.diff(bounds), 1))


def _features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The table entries of every text's n-grams, in order of texts, and their bounds.

    N-grams are single words and pairs of neighbours, once for the words between
    white space and once for the runs of punctuation marks. A word that follows
    itself is the same pair whatever the word.
    """
    both = zip(wordcodes.words(texts, wordcodes.NOT_SPACE), wordcodes.words(texts, _MARKS), strict=True)
    for kinds in both:
        codes, owners = [], []
        for kind, found in enumerate(kinds):
            own = found.codes + np.uint64(kind)
            text = np.repeat(np.arange(len(found.counts)), found.counts)
            pair = text[1:] == text[:-1]
            pairs = np.where(own[1:] == own[:-1], np.uint64(kind), wordcodes.mix(own[:-1] * np.uint64(3) + own[1:]))
            codes += [own, pairs[pair]]
            owners += [text, text[1:][pair]]
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        features = (wordcodes.mix(np.concatenate(codes)) % np.uint64(FEATURES)).astype(np.int64)
        yield kinds[0].first, features[order], np.searchsorted(owner[order], np.arange(len(kinds[0].counts) + 1))


def follow_the_leader(
    texts: pa.Array, labels: np.ndarray, passes: int, *, alpha: float = 0.3, beta: float = 1.0, l1: float = 0.05, l2: float = 0.1
) -> tuple[np.ndarray, float]:
    """Logistic regression by follow-the-regularised-leader updates, one text at a time."""
    z, n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)

    def weights(at):
        pull = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0, pull / ((beta + np.sqrt(n[at])) / alpha + l2))

    examples = []
    for first, features, bounds in _features(texts):
        for k in range(len(bounds) - 1):
            at, count = np.unique(features[bounds[k] : bounds[k + 1]], return_counts=True)
            values = np.append(count / np.sqrt(max(1, count.sum())), 1.0)
            examples.append((np.append(at, FEATURES), values, labels[first + k]))
    for _ in range(passes):
        for at, values, label in examples:
            w = weights(at)
            slope = (_chance(w @ values) - label) * values
            sigma = (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / alpha
            z[at] += slope - sigma * w
            n[at] += slope**2
    learned = weights(np.arange(FEATURES + 1))
    return learned[:-1], float(learned[-1])
