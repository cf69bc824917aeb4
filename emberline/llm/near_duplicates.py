"""Near-duplicate documents by weighted MinHash signatures.

A document is a multiset of five-word shingles. Each shingle and weight
interval owns a Poisson process of points; a point has a time, a weight and a
place in the signature, all drawn from hashes, and counts where its weight lies
below the shingle's. A signature keeps the earliest point of every place. Two
documents then agree at a place with exactly their weighted Jaccard similarity
as probability. Weight intervals double in length, so a shingle repeated a
thousand times needs ten processes, and only points early enough to matter are
drawn.

Signatures are cut into bands. Documents sharing a band are compared exactly
with two of them: the one that shares the most bands with others, which finds
the original in a group of its variants, and then, in bands that still hold
several classes, one drawn anew for each band. The links found form classes.
Exact copies are folded into one document before.

Boilerplate can put many documents in a band that are unlike those they are
compared with, yet contain near copies of each other. Where a band still holds
several classes, each shingle among the rarest fifth of a document serves as
one more band: two similar documents differ in so few shingles that they share
one of those, while documents that have only boilerplate in common do not.
Two documents of each shingle are compared with the others first, so a group
of copies soon is one class. Then every two documents of a shingle that are
still of different classes are compared, so no link within a band is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.llm.bytespans import Texts, owners, ragged, scramble, text_blocks
from emberline.operators.graph import components, store
from emberline.llm.decontamination import Words
from emberline.session import ship_package
from emberline.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Documents at the similarity limit share at least one of 32 bands of 5 places with probability 0.999997.
BANDS = 32
BAND_PLACES = 5
PLACES = BANDS * BAND_PLACES

#: Documents that share a rare shingle meet the others in parts of about this many.
PART_DOCUMENTS = 500

_ELEMENT_BITS = 44
_UNIT = 2.0**-53


def weighted_shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles and their counts, with bounds per text.

    A text of fewer than five words is one shingle of all its words.
    """
    size = np.diff(words.bounds)
    hashes = words.shingles(SHINGLE_WORDS)
    text = owners(words.bounds)
    inside = text[: len(hashes)] == text[SHINGLE_WORDS - 1 :] if len(hashes) else np.empty(0, bool)
    found, owner = [hashes[inside]], [text[: len(hashes)][inside]]
    for count in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(size == count)
        found.append(words.shingles(count)[words.bounds[short]] if len(short) else np.empty(0, np.uint64))
        owner.append(short)
    keys = np.concatenate(found) >> np.uint64(64 - _ELEMENT_BITS) | np.concatenate(owner).astype(np.uint64) << np.uint64(_ELEMENT_BITS)
    kinds, counts = np.unique(keys, return_counts=True)
    bounds = np.searchsorted(kinds, np.arange(len(size) + 1, dtype=np.uint64) << np.uint64(_ELEMENT_BITS))
    return kinds & np.uint64((1 << _ELEMENT_BITS) - 1), counts, bounds


def signatures(elements: np.ndarray, weights: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of `PLACES` point names per text; texts without elements get zeros."""
    texts = len(bounds) - 1
    best = np.full((texts, PLACES), np.iinfo(np.uint64).max, np.uint64)
    total = np.zeros(texts + 1)
    np.cumsum(np.bincount(owners(bounds), weights, texts), out=total[1:])
    total = np.diff(total)
    waiting = np.flatnonzero(total)
    horizon = PLACES * (np.log(PLACES) + 5) / np.maximum(total, 1)
    while len(waiting):
        chosen = np.zeros(texts, dtype=bool)
        chosen[waiting] = True
        _draw_points(elements, weights, owners(bounds), chosen, horizon, best)
        # A place that stayed empty needs later points: look twice as far.
        waiting = waiting[(best[waiting] == np.iinfo(np.uint64).max).any(axis=1)]
        horizon[waiting] *= 2
    names = (best & np.uint64(0xFFFFFFFF)).astype(np.uint64)
    names[total == 0] = 0
    return names


def _draw_points(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, chosen: np.ndarray, horizon: np.ndarray, best: np.ndarray) -> None:
    """Put all points of the chosen texts up to their horizon into `best`, earliest first in time."""
    flat = best.reshape(-1)
    low, level = 0, 0
    while True:
        high = max(1, 2 * low)
        own = np.flatnonzero(chosen[owner] & (weights > low))
        if not len(own):
            return
        seed = scramble(elements[own] + _multiple(0x9E3779B97F4A7C15, level + 1))
        text, weight, time = owner[own], weights[own], np.zeros(len(own))
        until, step = horizon[text], 0
        while len(seed):
            step += 1
            draw = scramble(seed + _multiple(0xC2B2AE3D27D4EB4F, step))
            time = time - np.log((draw >> np.uint64(11)).astype(np.float64) * _UNIT + _UNIT / 2) / (high - low)
            early = time <= until
            seed, text, weight, time, until, draw = (x[early] for x in (seed, text, weight, time, until, draw))
            where = scramble(draw)
            place = ((where >> np.uint64(40)) * np.uint64(PLACES) >> np.uint64(24)).astype(np.int64)
            point = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | (where & np.uint64(0xFFFFFFFF))
            slot = text * PLACES + place
            if high - low > 1:
                height = low + (high - low) * ((scramble(where) >> np.uint64(11)).astype(np.float64) * _UNIT)
                under = height < weight
                slot, point = slot[under], point[under]
            np.minimum.at(flat, slot, point)
        low, level = high, level + 1


def _multiple(value: int, times: int) -> np.uint64:
    return np.uint64(value * times % 2**64)


def band_keys(names: np.ndarray) -> np.ndarray:
    """A hash of each band's places, different for every band."""
    parts = names.reshape(len(names), BANDS, BAND_PLACES)
    mixed = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for place in range(BAND_PLACES):
        mixed = scramble(mixed * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, place])
    return mixed.astype(np.int64)


def signed_documents(docs: DataFrame) -> DataFrame:
    """Per document a digest of its words (null without any) and the band keys of its signature."""
    ship_package(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_blocks(batches):
            words = Words.of(texts)
            keys = band_keys(signatures(*weighted_shingles(words)))
            digests = [
                hashlib.blake2b(words.hashes[a:b].tobytes(), digest_size=16).digest() if b > a else None
                for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)
            ]
            bands = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)), pa.array(keys.reshape(-1)))
            yield pa.RecordBatch.from_arrays([texts.rows.column("doc_id"), pa.array(digests, pa.binary()), bands], ["doc_id", "words", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, words binary, bands array<long>")


def similar_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of documents whose shingle multisets overlap by `SIMILARITY` or more."""
    texts = docs.select("doc_id", "text")
    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b").select("a", "b", "text_a", "text_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left in text_blocks(batches, "text_a"):
            right = next(text_blocks(iter([left.rows]), "text_b", limit=1 << 60))
            similar = np.array(_similarities(left, right)) >= SIMILARITY
            yield left.rows.select(["a", "b"]).filter(pa.array(similar))

    return both.mapInArrow(compare, pairs.select("a", "b").schema)


def _similarities(left: Texts, right: Texts) -> list[float]:
    """Weighted Jaccard similarity of each text with its counterpart."""
    (kinds, counts, at), (others, times, to) = (weighted_shingles(Words.of(x)) for x in (left, right))
    found = []
    for i in range(len(left)):
        one, other = slice(at[i], at[i + 1]), slice(to[i], to[i + 1])
        _, a, b = np.intersect1d(kinds[one], others[other], assume_unique=True, return_indices=True)
        shared = int(np.minimum(counts[one][a], times[other][b]).sum())
        found.append(shared / max(1, int(counts[one].sum() + times[other].sum()) - shared))
    return found


def shared_bands(distinct: DataFrame) -> DataFrame:
    """The bands (``key``, ``doc``) that several of the documents (``doc``, ``bands``) share, with ``n``, how many do."""
    members = distinct.select("doc", F.explode("bands").alias("key"))
    sizes = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    return store(members.join(sizes, "key"), "shared-bands")


def _met(pairs: DataFrame) -> DataFrame:
    """Distinct pairs ``a`` > ``b`` of ``doc`` and ``hub`` with ``n``, how many bands led to them."""
    return store(pairs.groupBy(F.greatest("doc", "hub").alias("a"), F.least("doc", "hub").alias("b")).agg(F.count("*").alias("n")), "pairs")


def central_pairs(shared: DataFrame) -> DataFrame:
    """Each document with the one in each of its bands that shares the most bands with others."""
    popular = shared.groupBy("doc").agg(F.sum("n").alias("weight"))
    hubs = shared.join(popular, "doc").groupBy("key").agg(F.max_by("doc", F.struct("weight", "doc")).alias("hub"))
    return _met(shared.join(hubs, "key").where("doc <> hub"))


def drawn_pairs(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """Each document with one drawn anew for each of its bands, where the two are still of different classes."""
    placed = shared.join(classes, "doc").select("key", "doc", "class")
    drawn = F.min_by(F.struct("doc", "class"), F.xxhash64("doc", "key"))
    hubs = placed.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high"), drawn.alias("drawn")).where("low < high")
    return _met(placed.join(hubs, "key").where("class <> drawn.class").select("doc", F.col("drawn.doc").alias("hub")))


def linked_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """`classes` (``doc``, ``class``) after links (``a``, ``b``) between documents; only links between classes are followed."""
    if links.isEmpty():
        return classes
    class_of = {x: classes.select(F.col("doc").alias(x), F.col("class").alias(f"class_{x}")) for x in ("a", "b")}
    between = links.join(class_of["a"], "a").join(class_of["b"], "b").select(F.col("class_a").alias("a"), F.col("class_b").alias("b")).distinct()
    roots = components(between)
    return store(classes.join(roots, F.col("class") == F.col("node"), "left").select("doc", F.coalesce("root", "class").alias("class")), "classes")


def pairs_apart(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``, ``n``) whose documents are in different classes."""
    class_of = {x: classes.select(F.col("doc").alias(x), F.col("class").alias(f"class_{x}")) for x in ("a", "b")}
    return pairs.join(class_of["a"], "a").join(class_of["b"], "b").where("class_a <> class_b").select("a", "b", "n")


def compared_classes(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """`classes` after all `pairs` (``a``, ``b``, ``n``) were compared or had come into one class.

    A document is compared with the one it shares most bands with first: one
    link joins it to its class, and only pairs of different classes are left.
    """
    first = store(pairs.groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b")), "first-pairs")
    classes = linked_classes(classes, store(similar_pairs(first, docs), "links"))
    rest = store(pairs_apart(pairs.join(first, ["a", "b"], "left_anti"), classes), "pairs")
    return linked_classes(classes, store(similar_pairs(rest, docs), "links"))


def undecided_documents(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """Documents (``doc``, ``class``) that share a band with one of another class they were not compared with."""
    placed = buckets.join(classes, "doc").select("key", "doc", "class")
    mixed = placed.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    return placed.join(mixed, "key", "left_semi").select("doc", "class").distinct()


def rare_shingles(undecided: DataFrame, docs: DataFrame) -> DataFrame:
    """The rarest fifth of every undecided document's shingles, with each one's ``place`` among all ``size`` of them.

    Shingles are ordered from rare to common, the n-th repetition in a text
    being a shingle of its own. Texts of x and y shingles are similar if they
    share at least 4/9 (x + y). The first one they share then has that many
    from its place on, in both, and is among the rarest fifth.
    """
    texts = docs.select("doc_id", "text").join(undecided, docs["doc_id"] == undecided["doc"]).select("doc", "class", F.xxhash64("text").alias("copy"), "text")
    kind = undecided.schema["doc"].dataType.simpleString()

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            kinds, counts, bounds = weighted_shingles(Words.of(block))
            text, repeated = np.repeat(owners(bounds), counts), ragged(np.zeros(len(counts), np.int64), counts)
            shingles = scramble(np.repeat(kinds, counts) + repeated.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            rows = block.rows.select(["doc", "class", "copy"]).take(pa.array(text))
            size = np.bincount(text, minlength=len(block))[text]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(size), pa.array(shingles.view(np.int64))], ["doc", "class", "copy", "size", "shingle"])

    held = texts.mapInArrow(spread, f"doc {kind}, class {kind}, copy long, size long, shingle long")
    # A shingle of one class only leads to no pair; it still counts in the size, as one of the rarest.
    shared = held.groupBy("shingle").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    text = Window.partitionBy("doc", "copy")
    placed = held.join(shared.select("shingle", "n"), "shingle").select(
        "*", (F.col("size") - F.count("*").over(text) + F.row_number().over(text.orderBy("n", "shingle"))).alias("place")
    )
    return store(placed.where("5 * (size - place + 1) >= 4 * size").select("doc", "class", "size", "shingle", "place"), "rare-shingles")


def _may_be_similar(one: str, other: str) -> str:
    """Whether enough shingles follow the shared one in both documents."""
    return f"9 * least({one}size - {one}place + 1, {other}size - {other}place + 1) >= 4 * ({one}size + {other}size)"


def pairs_by_rare_shingles(undecided: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of different classes that share one of their rarest shingles, at most two per document and shingle."""
    return leading_pairs(rare_shingles(undecided, docs))


def leading_pairs(rare: DataFrame) -> DataFrame:
    """Each document with two of those that hold the same rare shingle, different ones for every shingle."""
    text, place = F.struct("doc", "class", "size", "place"), F.xxhash64("doc", "shingle")
    hubs = rare.groupBy("shingle").agg(F.min_by(text, place).alias("one"), F.max_by(text, place).alias("other"))
    met = rare.join(hubs, "shingle").withColumn("hub", F.explode(F.array("one", "other"))).where("class <> hub.class")
    met = met.where(_may_be_similar("", "hub."))
    return met.select(F.greatest("doc", "hub.doc").alias("a"), F.least("doc", "hub.doc").alias("b")).distinct()


def remaining_pairs(rare: DataFrame, classes: DataFrame, compared: DataFrame) -> DataFrame:
    """All pairs (``a``, ``b``) that share a rare shingle, are still of different classes and were not `compared`.

    Where many documents hold a shingle, they meet in parts, each in a task of its own.
    """
    placed = rare.drop("class").join(classes, "doc")
    parts = F.ceil(F.count("*") / PART_DOCUMENTS).cast("int").alias("parts")
    mixed = placed.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high"), parts).where("low < high")
    placed = placed.join(mixed.select("shingle", "parts"), "shingle")
    text = F.struct("doc", "class", "size", "place")
    one = placed.select("shingle", F.pmod(F.xxhash64("doc"), "parts").cast("int").alias("part"), text.alias("one"))
    other = placed.select("shingle", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), text.alias("other"))
    met = one.join(other, ["shingle", "part"]).where("one.doc > other.doc and one.class <> other.class").where(_may_be_similar("one.", "other."))
    return met.select(F.col("one.doc").alias("a"), F.col("other.doc").alias("b")).distinct().join(compared, ["a", "b"], "left_anti")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """The class of every document: the smallest ``doc_id`` it is linked to, directly or through others.

    Documents are linked when their multisets of five-word shingles have a
    weighted Jaccard similarity of at least 0.8; words are compared without
    punctuation and with A-Z as a-z. A null text or one without words is a
    class of its own. Rows that repeat a ``doc_id`` fall into one class each;
    a null id has a null class. Other columns are ignored.
    """
    signed = store(signed_documents(docs), "signatures")
    distinct = store(
        signed.where("words is not null and doc_id is not null").groupBy("words").agg(F.min("doc_id").alias("doc"), F.min_by("bands", "doc_id").alias("bands")),
        "distinct-documents",
    )
    shared = shared_bands(distinct)
    classes = distinct.select("doc", F.col("doc").alias("class"))
    classes = compared_classes(central_pairs(shared), classes, docs)
    classes = compared_classes(drawn_pairs(shared, classes), classes, docs)
    undecided = store(undecided_documents(shared, classes), "undecided")
    if not undecided.isEmpty():
        rare = rare_shingles(undecided, docs)
        leading = store(leading_pairs(rare), "pairs")
        classes = linked_classes(classes, store(similar_pairs(leading, docs), "links"))
        rest = store(remaining_pairs(rare, classes, leading), "pairs")
        classes = linked_classes(classes, store(similar_pairs(rest, docs), "links"))
    classes = distinct.join(classes, "doc").select("words", "class")
    return signed.select("doc_id", "words").join(classes, "words", "left").select("doc_id", F.coalesce("class", "doc_id").alias("class_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents that name their class, with all columns: one of each group of near copies."""
    others = near_duplicate_classes(docs).where("doc_id <> class_id").select(F.col("doc_id").alias("near copy")).distinct()
    return docs.join(others, docs["doc_id"] == others["near copy"], "left_anti")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of the whole ``documents`` table."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))
