"""Find benchmark text in documents: a set join on the rarest shingle of every window.

An item is cut into windows of 13 words. A document that holds a window holds
all of its shingles, so it is enough to join on one of them, and the one that
is rarest in the corpus gives the fewest candidates. A candidate's place fixes
where the window would start; windows that would leave the document are
dropped, the others are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.bytespans import LOWER_CASE, LOWER_WORD, SpanHashes, Texts, owners, ragged, runs, scramble, text_blocks, totals
from emberline.operators.graph import store
from emberline.session import ship_package
from emberline.sources.tables import read_table

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
#: Benchmark text sent to the executors at once; a larger benchmark takes several passes.
BLOCK_CHARS = 32_000_000
#: A document is contaminated when one word in so many is hit.
HIT_WORDS_IN = 20

_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """The lower-case words of a block of texts with their hashes."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Words:
        data = LOWER_CASE[texts.data]
        starts, ends, bounds = runs(LOWER_WORD[data], texts.offsets)
        return cls(data, starts, ends, bounds, SpanHashes(data).of(starts, ends))

    def shingles(self, size: int) -> np.ndarray:
        """The hash of the `size` words from each word on, whatever text they belong to."""
        count = max(0, len(self.hashes) - size + 1)
        mixed = np.zeros(count, np.uint64)
        for i in range(size):
            mixed = mixed * _STEP + self.hashes[i : i + count]
        return scramble(mixed)

    def phrase(self, first: int, size: int) -> bytes:
        data = self.data
        return b" ".join([data[a:b].tobytes() for a, b in zip(self.starts[first : first + size], self.ends[first : first + size])])


class Windows:
    """The distinct windows of one block of benchmark items, ready for lookup by shingle."""

    def __init__(self, items: list[tuple[str, str]]):
        names: dict[bytes, set[str]] = {}
        for item, text in items:
            words = _words(text)
            for start in range(max(1, len(words) - WINDOW_WORDS + 1) if words else 0):
                names.setdefault(b" ".join(words[start : start + WINDOW_WORDS]), set()).add(item)
        self.texts = sorted(names)
        self.items = [sorted(names[x]) for x in self.texts]
        self.sizes = np.array([x.count(b" ") + 1 for x in self.texts], np.int64)
        found = []
        for number, text in enumerate(self.texts):
            whole = Words.of(_as_texts(text))
            size = min(SHINGLE_WORDS, len(whole.hashes))
            found += [(size, value, number, place) for place, value in enumerate(whole.shingles(size).tolist())]
        self.shingles = np.array(found, dtype=[("size", "i8"), ("hash", "u8"), ("window", "i8"), ("place", "i8")])
        self.keys = {int(n): np.unique(self.shingles["hash"][self.shingles["size"] == n]) for n in np.unique(self.shingles["size"])}

    def keep_rarest(self, counts: dict[tuple[int, int], int]) -> None:
        """Leave each window only its shingle with the fewest occurrences in the corpus."""
        times = np.array([counts.get((int(s), int(np.uint64(h).astype(np.int64))), 0) for s, h in zip(self.shingles["size"], self.shingles["hash"], strict=True)], np.int64)
        order = np.lexsort((self.shingles["place"], times, self.shingles["window"]))
        first = np.unique(self.shingles["window"][order], return_index=True)[1]
        self.shingles = np.sort(self.shingles[order][first], order=["size", "hash"])
        self.keys = {int(n): np.unique(self.shingles["hash"][self.shingles["size"] == n]) for n in np.unique(self.shingles["size"])}

    def lookups(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each shingle size: the words that start a known shingle, and the shingles' hashes."""
        for size, keys in self.keys.items():
            hashes = words.shingles(size)
            # A small table of hash ends turns nearly all words away before the search.
            likely = np.zeros(1 << 18, dtype=bool)
            likely[(keys & np.uint64(0x3FFFF)).astype(np.int64)] = True
            at = np.flatnonzero(likely[(hashes & np.uint64(0x3FFFF)).astype(np.int64)])
            near = np.minimum(np.searchsorted(keys, hashes[at]), len(keys) - 1)
            at = at[keys[near] == hashes[at]]
            yield size, at, hashes[at]

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and window number of every place where a window occurs."""
        places, numbers = [], []
        text_of = owners(words.bounds)
        for size, at, hashes in self.lookups(words):
            known = self.shingles[self.shingles["size"] == size]
            low, high = (np.searchsorted(known["hash"], hashes, side=x) for x in ("left", "right"))
            candidate = known[ragged(low, high - low)]
            hit = np.repeat(at, high - low)
            start = hit - candidate["place"]
            end = start + self.sizes[candidate["window"]]
            text = text_of[hit]
            inside = (start >= words.bounds[text]) & (end <= words.bounds[text + 1])
            places.append(start[inside])
            numbers.append(candidate["window"][inside])
        if not places:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        place, number = np.concatenate(places), np.concatenate(numbers)
        same = np.array([words.phrase(p, self.sizes[n]) == self.texts[n] for p, n in zip(place.tolist(), number.tolist(), strict=True)], dtype=bool)
        return place[same], number[same]


def _as_texts(text: bytes) -> Texts:
    return Texts(None, np.frombuffer(text, np.uint8), np.array([0, len(text)]))


def _words(text: str) -> list[bytes]:
    words = Words.of(_as_texts(text.encode()))
    return [words.data[a:b].tobytes() for a, b in zip(words.starts, words.ends, strict=True)]


def _block_count(benchmark: DataFrame) -> int:
    """In how many blocks of bounded size the benchmark is handled."""
    return 1 + (benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS


def _benchmark_block(docs: DataFrame, benchmark: DataFrame, block: int, blocks: int) -> Windows:
    """One block of the benchmark with its rarest shingles chosen."""
    items = benchmark.where(F.col("text").isNotNull()).select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
    windows = Windows([(x.item, x.text) for x in part.collect()])
    windows.keep_rarest(_corpus_counts(docs, windows))
    return windows


def _corpus_counts(docs: DataFrame, windows: Windows) -> dict[tuple[int, int], int]:
    """How often each of the windows' shingles occurs in all documents."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(windows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        total = {size: np.zeros(len(keys), np.int64) for size, keys in known.keys.items()}
        for texts in text_blocks(batches):
            for size, _, hashes in known.lookups(Words.of(texts)):
                total[size] += np.bincount(np.searchsorted(known.keys[size], hashes), minlength=len(total[size]))
        for size, times in total.items():
            seen = np.flatnonzero(times)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(seen), size)), pa.array(known.keys[size][seen].astype(np.int64)), pa.array(times[seen])], ["size", "hash", "times"]
            )

    counted = docs.select("text").mapInArrow(count, "size long, hash long, times long").groupBy("size", "hash").agg(F.sum("times").alias("times"))
    return {(x["size"], x["hash"]): x["times"] for x in counted.collect()}


def hit_words(texts: Texts, windows: Windows) -> tuple[Words, np.ndarray, list[list[str]]]:
    """The words of a block, which of them are hit, and each text's items."""
    words = Words.of(texts)
    place, number = windows.occurrences(words)
    cover = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(cover, place, 1)
    np.add.at(cover, place + windows.sizes[number], -1)
    found: list[set[str]] = [set() for _ in range(len(texts))]
    text = np.searchsorted(words.bounds, place, side="right") - 1
    for key in np.unique(text * len(windows.texts) + number).tolist() if len(place) else []:
        one, window = divmod(key, len(windows.texts))
        found[one].update(windows.items[window])
    return words, np.cumsum(cover[:-1]) > 0, [sorted(x) for x in found]


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark words and items in every document, one row per input row.

    ``n_words`` counts words (letters, digits and non-ASCII characters, A-Z as
    a-z), ``n_hit`` those inside an occurrence of a benchmark window, and
    ``items`` lists the items with such windows, sorted as strings. A document
    is ``contaminated`` when at least one word in 20 is hit. An item of fewer
    than 13 words is one window; an item without words matches nothing, and a
    null item id is listed as an empty string. A null text has no words.
    Repeated rows and null ids are kept as they are; other columns are ignored.
    """
    return _row_contamination(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), benchmark)


def _row_contamination(rows: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`contamination` of numbered rows.

    A benchmark of one block takes one pass. A larger one takes a pass for each
    block, whose hits are stored before the next block is read, so the driver
    and the tasks never hold more than one.
    """
    blocks = _block_count(benchmark)
    if blocks == 1:
        found = _hits(rows, _benchmark_block(rows, benchmark, 0, 1))
    else:
        # Stored once: row numbers made anew for every block need not agree.
        rows = store(rows, "numbered-documents")
        parts = [store(_hits(rows, _benchmark_block(rows, benchmark, block, blocks)), "benchmark-hits") for block in range(blocks)]
        found = reduce(DataFrame.unionByName, parts).groupBy("doc_id", "row", "n_words").agg(
            F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")
        )
    n_hit = F.size("hits").cast("long")
    return found.select("doc_id", "row", "n_words", n_hit.alias("n_hit"), "items", ((n_hit > 0) & (HIT_WORDS_IN * n_hit >= F.col("n_words"))).alias("contaminated"))


def _hits(rows: DataFrame, windows: Windows) -> DataFrame:
    ship_package(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(windows)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_blocks(batches):
            words, hit, items = hit_words(texts, shared.value)
            places = np.flatnonzero(hit)
            first = np.searchsorted(places, words.bounds)
            within = places - words.bounds[owners(first)]
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("doc_id"), texts.rows.column("row"), pa.array(np.diff(words.bounds)),
                 pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(within)), pa.array(items, pa.list_(pa.string()))],
                ["doc_id", "row", "n_words", "hits", "items"],
            )

    return rows.mapInArrow(find, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, row long, n_words long, hits array<long>, items array<string>")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of documents that are not contaminated, with all their columns."""
    ship_package(docs.sparkSession)
    if _block_count(benchmark) > 1:
        row = "row of contamination"
        numbered = store(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
        found = _row_contamination(numbered.select("doc_id", "text", F.col(row).alias("row")), benchmark)
        bad = found.where("contaminated").select(F.col("row").alias(row))
        return numbered.join(bad, row, "left_anti").select(*docs.columns)
    shared = docs.sparkSession.sparkContext.broadcast(_benchmark_block(docs, benchmark, 0, 1))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_blocks(batches):
            words, hit, _ = hit_words(texts, shared.value)
            n_hit = totals(hit, words.bounds)
            yield texts.rows.filter(pa.array((n_hit == 0) | (HIT_WORDS_IN * n_hit < np.diff(words.bounds))))

    return docs.mapInArrow(clean, docs.schema)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contamination of the whole ``documents`` table by the ``benchmark`` table."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )
