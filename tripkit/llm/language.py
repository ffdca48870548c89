"""Language identification word by word with a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripkit.llm import wordcodes

#: What texts without a letter are, and all texts when nothing was learned.
UNDETERMINED = "und"
#: Weights are kept in a table of so many rows; features share rows by their hash.
FEATURES = 1 << 18
#: Words that are labelled as one chain; longer texts are several chains.
CHAIN = 512


@dataclass
class LanguageModel:
    """Feature weights and transition scores for each language."""

    languages: list[str]
    weights: np.ndarray  # FEATURES x languages
    transitions: np.ndarray  # languages x languages


def learn_languages(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", *,
    texts_per_language: int = 1500, words_per_text: int = 40, epochs: int = 6, seed: int = 7,
) -> LanguageModel:
    """Learn the languages that ``lang_col`` names from a bounded sample.

    Of each language the first ``texts_per_language`` distinct texts in the order of
    a hash are drawn, and of each text one run of ``words_per_text`` words at a hashed place.
    The runs are chained in random order, so the model also sees text that
    switches between languages and learns how rarely it does. Rows whose text or
    language is null teach nothing.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    rows = rows.withColumn("code", F.xxhash64("text", F.lit(seed)))
    counts = {r["lang"]: r["n"] for r in rows.select("lang", "code").distinct().groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros((0, 0)))
    spark = docs.sparkSession
    # Twice the share that is needed holds the first texts for certain, and few others.
    share = spark.createDataFrame([(k, 2 * texts_per_language / n + 100 / n) for k, n in counts.items()], "lang string, share double")
    chance = F.pmod("code", F.lit(1 << 30)) / (1 << 30)
    words = F.split("text", r"\s+")
    place = F.pmod(F.xxhash64("text"), F.greatest(F.size("words") - words_per_text, F.lit(1))).cast("int") + 1
    sample = (
        rows.withColumn("chance", chance).join(F.broadcast(share), "lang").where("chance < share").withColumn("words", words)
        .select("lang", "chance", "code", F.array_join(F.slice("words", place, words_per_text), " ").alias("text")).distinct()
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("chance", "code"))
    drawn = sorted((r["lang"], r["text"]) for r in sample.withColumn("rank", rank).where(F.col("rank") <= texts_per_language).collect())
    return _fit(languages, drawn, epochs, np.random.default_rng(seed))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The main language of every whole text.

    Returns ``id``, ``language`` (that of the largest share of words), ``score``
    (this share, from 0 to 1) and ``shares`` (the share of every language), where a
    word counts for each language by its probability. Texts that are null or have
    no letter are undetermined with score 0 and no shares.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), has_letter(text_col).alias("letters"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    n = len(model.languages)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for found in wordcodes.words(batch["text"], wordcodes.LETTERS):
                size = len(found.counts)
                share = np.zeros((size, n))
                if n and len(found.codes):
                    text = np.repeat(np.arange(size), found.counts)
                    for k, p in enumerate(word_probabilities(found, model).T):
                        share[:, k] = np.bincount(text, p, size)
                    share /= np.maximum(found.counts, 1)[:, None]
                known = batch["letters"].slice(found.first, size).to_numpy(zero_copy_only=False) & (found.counts > 0) & (n > 0)
                best = np.where(known, share.argmax(axis=1) if n else 0, n)
                score = np.where(known, share.max(axis=1, initial=0), 0.0).clip(0, 1)
                offsets = pa.array(np.concatenate(([0], np.cumsum(known * n))).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].slice(found.first, size), pa.array(names[best], pa.string()), pa.array(score),
                        pa.ListArray.from_arrays(offsets, pa.array(share[known].ravel())),
                    ],
                    names=["id", "language", "score", "shares"],
                )

    told = StructType.fromDDL("language string, score double, shares array<double>")
    found = rows.mapInArrow(identify, StructType([rows.schema["id"], *told]))
    labels = F.array(*map(F.lit, model.languages)) if n else F.expr("CAST(array() AS array<string>)")
    return found.withColumn("shares", F.map_from_arrays(F.slice(labels, 1, F.size("shares")), "shares"))


def has_letter(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


def word_probabilities(found: wordcodes.Words, model: LanguageModel) -> np.ndarray:
    """The probability of each language for every word, given all words of its chain."""
    chains = -(-found.counts // CHAIN)
    text = np.repeat(np.arange(len(chains)), chains)
    number = np.arange(len(text)) - (np.cumsum(chains) - chains)[text]
    begin = found.bounds[:-1][text] + number * CHAIN
    length = np.minimum(found.bounds[1:][text] - begin, CHAIN)
    order = np.argsort(-length, kind="stable")
    return _forward_backward(_scores(found, model.weights), begin[order], length[order], model.transitions)[0]


def _features(found: wordcodes.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the weight table: the word itself and its affixes; its byte trigrams, and where those of each word begin."""
    data = np.concatenate(([32], wordcodes.lower_ascii(found.data), [32, 32])).astype(np.uint32)
    start, end = found.start + 1, found.end + 1
    kinds = [found.codes]
    for k in (2, 3, 4):
        for side, base in ((k, start), (k + 8, end - k)):
            code = np.full(len(start), side, np.uint64)
            for i in range(k):
                place = base + i
                code = code * np.uint64(257) + np.where((place >= start) & (place < end), data[np.clip(place, 0, len(data) - 1)], 256).astype(np.uint64)
            kinds.append(wordcodes.mix(code))
    own = np.stack([k % np.uint64(FEATURES) for k in kinds], axis=1).astype(np.int64)
    sizes = end - start
    first = np.cumsum(sizes) - sizes
    at = np.repeat(start - 1 - first, sizes) + np.arange(int(sizes.sum()))
    grams = (data[at] * np.uint32(65599) + data[at + 1]) * np.uint32(65599) + data[at + 2]
    return own, ((grams * np.uint32(2654435761)) >> np.uint32(14)).astype(np.int64), first


def _scores(found: wordcodes.Words, weights: np.ndarray) -> np.ndarray:
    own, grams, first = _features(found)
    scores = np.add.reduceat(weights[grams], first, axis=0)
    for k in range(own.shape[1]):
        scores += weights[own[:, k]]
    return scores


def _forward_backward(scores, begin, length, transitions):
    """Probabilities of each word's label, and of each pair of neighbouring labels summed over all words.

    Chains are given by their first word and length, longest first; step t works on all chains that reach it.
    """
    likely = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
    step = np.exp(transitions)
    ahead = np.empty_like(likely)
    pairs = np.zeros_like(step)
    longest = int(length[0]) if len(length) else 0
    alive = np.searchsorted(-length, -np.arange(longest), "left")
    for t in range(longest):
        at = begin[: alive[t]] + t
        p = likely[at] if t == 0 else likely[at] * (ahead[at - 1] @ step)
        ahead[at] = p / p.sum(axis=1, keepdims=True)
    result = ahead.copy()
    behind = np.ones((len(begin), step.shape[0]))
    for t in range(longest - 1, 0, -1):
        at = begin[: alive[t]] + t
        after = likely[at] * behind[: alive[t]]
        joint = ahead[at - 1][:, :, None] * step * after[:, None, :]
        joint /= joint.sum(axis=(1, 2), keepdims=True)
        pairs += joint.sum(axis=0)
        result[at - 1] = joint.sum(axis=2)
        back = after @ step.T
        behind[: alive[t]] = back / back.sum(axis=1, keepdims=True)
    return result, pairs


def _fit(languages: list[str], drawn: list[tuple[str, str]], epochs: int, rng: np.random.Generator, width: int = 64) -> LanguageModel:
    """Maximise the likelihood of the sample's labels by adaptive gradient steps."""
    n = len(languages)
    weights, seen = np.zeros((FEATURES, n), np.float32), np.full((FEATURES, n), 1e-3, np.float32)
    transitions, moved = np.zeros((n, n)), np.full((n, n), 1e-3)
    for _ in range(epochs):
        order = rng.permutation(len(drawn))
        texts = pa.array([drawn[k][1] for k in order], pa.string())
        labels = np.array([languages.index(drawn[k][0]) for k in order])
        for found in wordcodes.words(texts, wordcodes.LETTERS, block_bytes=20_000):
            if not len(found.codes):
                continue
            truth = np.repeat(labels[found.first : found.first + len(found.counts)], found.counts)
            begin = np.arange(0, len(truth), width)
            length = np.minimum(len(truth) - begin, width)
            own, grams, first = _features(found)
            scores = np.add.reduceat(weights[grams], first, axis=0) + weights[own].sum(axis=1)
            guess, pairs = _forward_backward(scores, begin, length, transitions)
            slope = -guess
            slope[np.arange(len(truth)), truth] += 1
            sizes = np.diff(np.append(first, len(grams)))
            rows = np.concatenate((own.ravel(), grams))
            steps = np.concatenate((np.repeat(slope, own.shape[1], axis=0), np.repeat(slope, sizes, axis=0)))
            used, which = np.unique(rows, return_inverse=True)
            total = np.stack([np.bincount(which, steps[:, k], len(used)) for k in range(n)], axis=1)
            seen[used] += total**2
            weights[used] += 0.1 * total / np.sqrt(seen[used])
            within = np.arange(1, len(truth))[np.arange(1, len(truth)) % width > 0]
            change = np.zeros((n, n))
            np.add.at(change, (truth[within - 1], truth[within]), 1)
            change -= pairs
            moved += change**2
            transitions += 0.1 * change / np.sqrt(moved)
    return LanguageModel(languages, weights, transitions)
