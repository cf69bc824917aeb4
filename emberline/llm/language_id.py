"""Language identification by sparse logistic regression on character n-grams.

Texts become TF-IDF vectors over hashed n-grams of letters. A multinomial
logistic regression is trained with follow-the-regularised-leader steps, whose
L1 part keeps most weights at exactly zero, and a temperature fitted on rows
kept back from training turns its scores into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.bytespans import Texts, byte_class, scramble, text_blocks
from emberline.session import ship_package
from emberline.sources.tables import read_table

UNKNOWN = "und"
BUCKET_BITS = 16
NGRAMS = (2, 3)
#: About so many labelled documents of each language train the model; the rest only count for the IDF.
TRAINING_ROWS_PER_LANGUAGE = 1000
CALIBRATION_SHARE = 0.2
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.05, 0.01
#: Which remainder of crc32(doc_id) by four is held out from learning.
HELD_OUT_PART = 2

_SPACE = 0x20
_FIRST_BYTES = byte_class((0x00, 0x7F), (0xC0, 0xFF))


@cache
def _letters() -> np.ndarray:
    """Per code point: its lower-case letter, or a space for anything that is no letter."""
    table = np.full(0x110000, _SPACE, np.uint32)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            low = letter.lower()
            table[point] = ord(low) if len(low) == 1 else point
    return table


def ngram_buckets(texts: Texts) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """For each n the hashed n-grams with their text's number, and which texts have a letter.

    Everything between letters counts as one space.
    """
    points = np.frombuffer(texts.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    letters = _letters()[points]
    sizes = texts.sums(_FIRST_BYTES[texts.data])
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    space = letters == _SPACE
    has_letter = np.bincount(owner[~space], minlength=len(texts)) > 0
    keep = np.ones(len(letters), dtype=bool)
    keep[1:] = ~(space[1:] & space[:-1] & (owner[1:] == owner[:-1]))
    letters, owner = letters[keep].astype(np.uint64), owner[keep]
    found, mixed = [], letters
    for n in range(2, max(NGRAMS) + 1):
        mixed = mixed[: max(0, len(letters) - n + 1)] * np.uint64(0x1F123BB5) + letters[n - 1 :]
        if n in NGRAMS:
            inside = owner[: len(mixed)] == owner[n - 1 :]
            found.append(((scramble(mixed[inside] + np.uint64(n)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), owner[: len(mixed)][inside]))
    return found, has_letter


def text_vectors(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text: its distinct buckets and their counts."""
    found, _ = ngram_buckets(texts)
    keys = np.concatenate([owner.astype(np.int64) << BUCKET_BITS | bucket for bucket, owner in found])
    kinds, counts = np.unique(keys, return_counts=True)
    bounds = np.searchsorted(kinds, np.arange(len(texts) + 1) << BUCKET_BITS)
    for a, b in zip(bounds, bounds[1:], strict=False):
        yield (kinds[a:b] & ((1 << BUCKET_BITS) - 1)).astype(np.int32), counts[a:b].astype(np.int32)


@dataclass
class LanguageModel:
    """Languages, one weight per bucket and language with the IDF multiplied in, biases and the temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        scores = scores / self.temperature
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def train(vectors: list[tuple[np.ndarray, np.ndarray]], labels: list[str], idf: np.ndarray) -> LanguageModel:
    """Fit the regression on one part of the vectors and the temperature on the rest."""
    languages = sorted(set(labels))
    answer = np.array([languages.index(x) for x in labels])
    order = np.random.default_rng(7).permutation(len(vectors))
    kept_back, training = np.split(order, [int(len(order) * CALIBRATION_SHARE)])
    shares = [100 * counts / max(1, counts.sum()) * idf[buckets] for buckets, counts in vectors]
    pull, seen = (np.zeros((len(idf) + 1, len(languages))) for _ in range(2))
    always = len(idf)

    def weights_of(pull: np.ndarray, seen: np.ndarray) -> np.ndarray:
        return np.where(np.abs(pull) <= L1, 0.0, (np.sign(pull) * L1 - pull) / ((BETA + np.sqrt(seen)) / ALPHA + L2))

    for _ in range(EPOCHS):
        for i in training:
            at = np.append(vectors[i][0], always)
            value = np.append(shares[i], 1.0)[:, None]
            weights = weights_of(pull[at], seen[at])
            scores = (weights * value).sum(axis=0)
            chance = np.exp(scores - scores.max())
            chance /= chance.sum()
            chance[answer[i]] -= 1
            slope = value * chance
            grown = seen[at] + slope**2
            pull[at] += slope - (np.sqrt(grown) - np.sqrt(seen[at])) / ALPHA * weights
            seen[at] = grown
    weights = weights_of(pull, seen)
    scores = np.array([shares[i] @ weights[vectors[i][0]] + weights[always] for i in kept_back]).reshape(-1, len(languages))
    model = LanguageModel(languages, (weights[:-1] * idf[:, None] * 100).astype(np.float32), weights[-1], 1.0)

    def surprise(temperature: float) -> float:
        model.temperature = temperature
        return -np.log(model.probabilities(scores)[np.arange(len(kept_back)), answer[kept_back]] + 1e-12).mean()

    model.temperature = min(np.geomspace(0.05, 20, 121), key=surprise) if len(kept_back) else 1.0
    return model


def fit_languages(docs: DataFrame) -> LanguageModel | None:
    """Learn from labelled documents; None if there are none.

    Document frequencies cover every labelled document. The regression takes
    about `TRAINING_ROWS_PER_LANGUAGE` documents of each language, chosen by a
    hash of the id, so the driver's work and memory do not grow with the corpus.
    """
    ship_package(docs.sparkSession)
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    sizes = {lang: n for lang, n in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for texts in text_blocks(batches):
            found, _ = ngram_buckets(texts)
            seen = np.zeros(1 << BUCKET_BITS, dtype=bool)
            limits = [np.searchsorted(owner, np.arange(len(texts) + 1)) for _, owner in found]
            for i in range(len(texts)):
                seen[:] = False
                for (buckets, _), bounds in zip(found, limits, strict=True):
                    seen[buckets[bounds[i] : bounds[i + 1]]] = True
                total += seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["bucket", "texts"])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_blocks(batches):
            packed = [(a.tobytes(), b.tobytes()) for a, b in text_vectors(texts)]
            buckets, counts = zip(*packed, strict=True)
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("doc_id").cast(pa.string()), texts.rows.column("lang"), pa.array(buckets), pa.array(counts)],
                ["doc_id", "lang", "buckets", "counts"],
            )

    counted = labelled.select("text").mapInArrow(frequencies, "bucket int, texts long").groupBy("bucket").agg(F.sum("texts"))
    idf = np.zeros(1 << BUCKET_BITS)
    for bucket, texts in counted.collect():
        idf[bucket] = np.log((1 + sum(sizes.values())) / (1 + texts)) + 1
    rate = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, TRAINING_ROWS_PER_LANGUAGE / n))))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < rate[F.col("lang")] * 1_000_000)
    rows = sorted(chosen.mapInArrow(vectors, "doc_id string, lang string, buckets binary, counts binary").collect())
    if not rows:
        return None
    return train([(np.frombuffer(x.buckets, np.int32), np.frombuffer(x.counts, np.int32)) for x in rows], [x.lang for x in rows], idf)


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The language of every text and its probability, from the text alone.

    Returns the input's columns except ``text`` plus ``lang_pred`` and
    ``score``, one row per input row; input columns of these names are
    replaced. A null text, a text without a letter, or
    any text when there is no model gives ``und`` with score 0. The first of
    equally likely languages in alphabetical order wins.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    others = [x for x in docs.columns if x not in ("text", "lang_pred", "score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for texts in text_blocks(batches):
            languages, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if known:
                found, has_letter = ngram_buckets(texts)
                sums, n = np.zeros((len(texts), len(known.languages))), np.zeros(len(texts))
                for buckets, owner in found:
                    if len(buckets):
                        present, first = np.unique(owner, return_index=True)
                        sums[present] += np.add.reduceat(known.weights[buckets], first, axis=0)
                        n += np.bincount(owner, minlength=len(texts))
                chances = known.probabilities(sums / np.maximum(n, 1)[:, None] + known.bias)
                best = chances.argmax(axis=1)
                languages = np.where(has_letter, np.array(known.languages, object)[best], UNKNOWN)
                score = np.where(has_letter, chances.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*(texts.rows.column(x) for x in others), pa.array(languages, pa.string()), pa.array(score)], [*others, "lang_pred", "score"]
            )

    kinds = ", ".join(f"`{x}` {docs.schema[x].dataType.simpleString()}" for x in others)
    return docs.mapInArrow(predict, f"{kinds}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of all documents with a model that never saw the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == HELD_OUT_PART).alias("held_out")
    )
    model = fit_languages(docs.where(~F.col("held_out")))
    return predict_languages(docs.select("doc_id", "held_out", "text"), model)
