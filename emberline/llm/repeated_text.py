"""Remove text of 400 bytes and more that stands anywhere else in the corpus.

Two suffixes that share their first 400 bytes mark a repeat. Sorting every
suffix of a corpus is out of reach, so anchors choose where to look: in any 400
bytes the 50 bytes with the smallest hash are an anchor, and equal strings have
equal anchors. Around each anchor that occurs twice, the strings holding it are
compared by hashes of running sums, which give the hash of any stretch at once.
A stretch is halved until its strings are all repeated or all single, so finding
how far a match extends takes a logarithmic number of comparisons. Strings that
hashes report as equal are then compared byte by byte.

Surroundings that are equal as a whole need no search: they are told by two
64-bit hashes, the anchor's and their own, and not compared further.

A phrase in very many documents gives one anchor with very many surroundings.
Those are never brought together: every stretch becomes a digest of 128 bits,
and counts of equal digests decide which ranges to halve further.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.bytespans import BLOCK_BYTES, SpanHashes, Texts, owners, text_blocks
from emberline.operators.graph import store
from emberline.session import ship_package
from emberline.sources.tables import read_table

REPEAT_BYTES = 400
ANCHOR_BYTES = 50
#: How far an anchor can lie from the start of a string that holds it.
REACH = REPEAT_BYTES - ANCHOR_BYTES
#: Surroundings of anchors compared in one task, on average.
GROUP_ROWS = 2_000
#: An anchor found more often than this is judged by counts of digests, spread over all tasks.
CROWD_ROWS = 20_000
#: There, offsets are judged in ranges of these sizes, the last one by one.
RANGE_STEPS = (64, 8, 1)

_NONE = np.iinfo(np.uint64).max


def _sliding(best: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``best`` over ``values[i:i + size]`` for every i that has so many values."""
    found, width = values, 1
    while 2 * width <= size:
        found, width = best(found[:-width], found[width:]), 2 * width
    return best(found[: len(values) - size + 1], found[size - width : size - width + len(values) - size + 1])


def anchor_places(texts: Texts, hashes: SpanHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, text number and hash of the anchors of a block."""
    nothing = np.empty(0, np.int64)
    count = len(texts.data) - ANCHOR_BYTES + 1
    if len(texts.data) < REPEAT_BYTES:
        return nothing, nothing, nothing.astype(np.uint64)
    starts = np.arange(count)
    values = hashes.of(starts, starts + ANCHOR_BYTES)
    owner = owners(texts.offsets)
    values[owner[:count] != owner[ANCHOR_BYTES - 1 :]] = _NONE
    least = _sliding(np.minimum, values, REACH + 1)
    least[owner[: len(least)] != owner[REPEAT_BYTES - 1 :]] = 0
    # A place is an anchor if it is the least of some string around it.
    padded = np.concatenate([np.zeros(REACH, np.uint64), least, np.zeros(REACH, np.uint64)])
    chosen = np.flatnonzero((values == _sliding(np.maximum, padded, REACH + 1)) & (values != _NONE))
    long = np.diff(texts.offsets)[owner[chosen]] >= REPEAT_BYTES
    return chosen[long], owner[chosen[long]], values[chosen[long]]


def anchors(docs: DataFrame) -> DataFrame:
    """One row per anchor: its hash, the hash of its surroundings and where it stands."""
    ship_package(docs.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_blocks(batches):
            hashes = SpanHashes(texts.data)
            at, text, values = anchor_places(texts, hashes)
            first, last = texts.offsets[text], texts.offsets[text + 1]
            left = np.minimum(at - first, REACH)
            around = hashes.of(at - left, np.minimum(at + REPEAT_BYTES, last)) + left.astype(np.uint64)
            rows = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("doc_id").take(rows), texts.rows.column("version").take(rows), pa.array(at - first),
                 pa.array(values.view(np.int64)), pa.array(around.view(np.int64))],
                ["doc_id", "version", "at", "anchor", "around"],
            )

    return docs.mapInArrow(find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, version long, at long, anchor long, around long")


def stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of stretches of a large buffer, with running sums over one block of it at a time."""
    found = np.empty(len(starts), np.uint64)
    order = np.argsort(starts, kind="stable")
    ordered, i = starts[order], 0
    while i < len(order):
        base = int(ordered[i])
        j = int(np.searchsorted(ordered, base + BLOCK_BYTES))
        part = order[i:j]
        sums = SpanHashes(data[base : int(ends[part].max())])
        found[part] = sums.of(starts[part] - base, ends[part] - base)
        i = j
    return found


def repeated_reach(data: np.ndarray, at: np.ndarray, left: np.ndarray, right: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far repeated strings reach left and right of each anchor; -1 left where none is repeated.

    Row i is an anchor at ``at[i]`` with ``left[i]`` bytes before it and
    ``right[i]`` from it on; rows of equal `anchor` are compared. A string is
    known by its offset, the bytes it has before the anchor. Ranges of offsets
    are halved: where everything that a range's strings cover is found twice,
    all of them are repeated; where what they have in common is found once,
    none is.
    """
    to_left, to_right = np.full(len(at), -1), np.zeros(len(at), np.int64)
    least, most = np.maximum(0, REPEAT_BYTES - right), np.minimum(left, REACH)
    rows = np.flatnonzero(least <= most)
    low, width = np.zeros(len(rows), np.int64), 512
    while width and len(rows):
        high = np.minimum(low + width - 1, REACH)
        cut = (low < least[rows]) | (high > most[rows])
        place = at[rows]
        # Rows that lack part of the range decide nothing here, but keep their anchor's other rows in play.
        end = np.where(cut, place, place + REPEAT_BYTES - low)
        start = np.where(cut, place, place - high)
        shared_start, shared_end = (np.where(cut, place, x) for x in (place - low, place + REPEAT_BYTES - high))
        whole, common = np.split(stretch_hashes(data, np.concatenate([start, shared_start]), np.concatenate([end, shared_end])), 2)
        group = _codes(anchor[rows], low)
        torn = np.bincount(group, cut, minlength=group.max() + 1)[group] > 0
        core = _codes(group, common, cut)
        same = _codes(core, whole)
        twice = (np.bincount(same)[same] > 1) & ~cut
        first = np.zeros(len(rows), dtype=bool)
        heads = np.unique(same, return_index=True)[1]
        first[heads] = True
        leader = heads[same]
        for i in np.flatnonzero(twice & ~first).tolist():
            j = leader[i]
            if not np.array_equal(data[start[i] : end[i]], data[start[j] : end[j]]):
                raise ValueError("two different stretches of text have equal hashes")
        hit = np.flatnonzero(twice)
        np.maximum.at(to_left, rows[hit], high[hit])
        np.maximum.at(to_right, rows[hit], REPEAT_BYTES - low[hit])
        kinds = np.bincount(core, first, minlength=core.max() + 1)[core]
        go_on = cut | ((first | cut) & (torn | (kinds > 1)))
        width //= 2
        rows, low = np.tile(rows[go_on], 2), np.concatenate([low[go_on], low[go_on] + width])
        usable = (low <= most[rows]) & (low + width - 1 >= least[rows])
        rows, low = rows[usable], low[usable]
    return to_left, to_right


def _codes(*columns: np.ndarray) -> np.ndarray:
    """Numbers from 0 in sorted order, equal for rows that agree in every column."""
    order = np.lexsort(columns)
    changed = np.zeros(len(order), dtype=bool)
    for column in columns:
        ordered = column[order]
        changed[1:] |= ordered[1:] != ordered[:-1]
    codes = np.empty(len(order), np.int64)
    codes[order] = np.cumsum(changed)
    return codes


def crowded_reach(contents: DataFrame) -> DataFrame:
    """`repeated_reach` for anchors with any number of surroundings, one row per one that repeats a string.

    Surroundings whose strings share nothing leave at the first count. Of those
    with equal content in a range, all are repeated there, and one goes on to
    be matched with others that agree in a part of it.
    """
    waiting, width, found = contents.withColumn("low", F.lit(0)), REACH + 1, []
    core, whole = ["anchor", "low", "common"], ["anchor", "low", "whole"]
    for step in RANGE_STEPS:
        parts = store(waiting.mapInArrow(_ranges(width, step), "anchor long, around long, low int, common binary, whole binary"), "ranges")
        # Stored, so that a small table meets the ranges without moving them: very many can share one string.
        shared = parts.groupBy(*core).agg(F.count("*").alias("n"), (F.min("whole") < F.max("whole")).alias("differs")).where("n > 1").drop("n")
        shared = store(shared, "shared-strings")
        alive = store(parts.join(shared, core), "shared-ranges")
        twice = store(alive.groupBy(*whole).agg(F.count("*").alias("n")).where("n > 1"), "repeated-ranges")
        found.append(alive.join(twice, whole, "left_semi").groupBy("anchor", "around").agg(
            F.least(F.max("low") + step - 1, F.lit(REACH)).alias("to_left"), (REPEAT_BYTES - F.min("low")).alias("to_right")
        ))
        going_on = alive.where("differs").groupBy(*whole).agg(F.min("around").alias("around")).drop("whole")
        waiting, width = contents.join(going_on, ["anchor", "around"]), step
    reaches = found[0]
    for more in found[1:]:
        reaches = reaches.unionByName(more)
    return reaches.groupBy("anchor", "around").agg(*(F.max(x).cast("long").alias(x) for x in ("to_left", "to_right")))


def _ranges(width: int, step: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut the `width` offsets from ``low`` on into ranges of `step`.

    Each gets a digest of what its strings have in common and one of all they
    cover. Surroundings that end within a range cover less; they count as
    different from all others there.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"anchor": pa.int64(), "around": pa.int64(), "low": pa.int32(), "common": pa.binary(), "whole": pa.binary()}
        for batch in batches:
            found = []
            for anchor, around, before, low, content in zip(*(batch.column(x).to_pylist() for x in ("anchor", "around", "before", "low", "content")), strict=True):
                least, most = REPEAT_BYTES - (len(content) - before), min(before, REACH)
                for first in range(low, min(low + width, most + 1), step):
                    last = min(first + step - 1, REACH)
                    if last < least:
                        continue
                    common = _digest(content[before - first : before + REPEAT_BYTES - last])
                    complete = least <= first and last <= most
                    whole = _digest(content[before - last : before + REPEAT_BYTES - first]) if complete else around.to_bytes(8, "little", signed=True)
                    found.append((anchor, around, first, common, whole))
            columns = zip(*found, strict=True) if found else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds.values(), strict=True)], list(kinds))

    return cut


def _digest(content: bytes) -> bytes:
    return hashlib.blake2b(content, digest_size=16).digest()


def repeated_spans(docs: DataFrame, crowd: int = CROWD_ROWS) -> DataFrame:
    """Per document the stretches (``start``, ``end`` in bytes) found elsewhere too; they may overlap."""
    places = store(anchors(docs), "anchors")
    seen = places.groupBy("anchor").agg(F.count("*").alias("n"), F.min("around").alias("least"), F.max("around").alias("most"))
    # Stored, so that Spark can split the join where one anchor has a large part of all places.
    twice = store(seen.where("n > 1").select("anchor", (F.col("least") < F.col("most")).alias("varies"), (F.col("n") > crowd).alias("crowded")), "anchor-counts")
    places = store(places.join(twice, "anchor"), "repeated-anchors")
    around = places.groupBy("anchor", "around", "varies", "crowded").agg(
        F.count("*").alias("times"), *(F.first(x).alias(x) for x in ("doc_id", "version", "at"))
    )
    compared = around.where("varies")
    contents = store(_contents(docs, compared), "surroundings")
    groups = 1 + contents.where("not crowded").count() // GROUP_ROWS
    reaches = contents.where("not crowded").groupBy(F.pmod("anchor", F.lit(groups)).alias("group")).applyInArrow(
        _compare, "anchor long, around long, to_left long, to_right long"
    )
    crowded = contents.where("crowded")
    if not crowded.isEmpty():
        reaches = reaches.unionByName(crowded_reach(crowded))
    known = (
        around.join(reaches, ["anchor", "around"], "left")
        .where("times > 1 or to_left >= 0")
        .select("anchor", "around", F.when(F.col("times") > 1, REACH).otherwise(F.col("to_left")).alias("to_left"),
                F.when(F.col("times") > 1, REPEAT_BYTES).otherwise(F.col("to_right")).alias("to_right"))
    )
    return places.join(store(known, "reaches"), ["anchor", "around"]).select(
        "doc_id", "version", F.greatest(F.col("at") - F.col("to_left"), F.lit(0)).alias("start"), (F.col("at") + F.col("to_right")).alias("end")
    )


def _contents(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The bytes around each anchor of `places`, from the documents that hold them."""
    wanted = places.groupBy("doc_id", "version").agg(F.collect_list(F.struct("at", "anchor", "around", "crowded")).alias("places"))
    texts = docs.join(wanted.withColumnsRenamed({"doc_id": "id", "version": "same"}), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("same")))
    return texts.select("text", "places").mapInArrow(_surroundings, "anchor long, around long, before int, content binary, crowded boolean")


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut out the bytes around each wanted anchor."""
    for texts in text_blocks(batches):
        found = []
        for i, places in enumerate(texts.rows.column("places").to_pylist()):
            data = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes()
            for x in places:
                before = min(x["at"], REACH)
                found.append((x["anchor"], x["around"], before, data[x["at"] - before : x["at"] + REPEAT_BYTES], x["crowded"]))
        kinds = {"anchor": pa.int64(), "around": pa.int64(), "before": pa.int32(), "content": pa.binary(), "crowded": pa.bool_()}
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*found, strict=True), kinds.values(), strict=True)], list(kinds))


def _compare(rows: pa.Table) -> pa.Table:
    """Run `repeated_reach` on the surroundings of one group of anchors."""
    rows = rows.combine_chunks()
    contents = rows.column("content").chunk(0).cast(pa.large_binary())
    _, offsets, data = contents.buffers()
    starts = np.frombuffer(offsets, np.int64, len(contents) + 1, 8 * contents.offset)
    before = rows.column("before").to_numpy().astype(np.int64)
    reach = repeated_reach(np.frombuffer(data, np.uint8), starts[:-1] + before, before, np.diff(starts) - before, rows.column("anchor").to_numpy())
    return pa.table({"anchor": rows.column("anchor"), "around": rows.column("around"), "to_left": reach[0], "to_right": reach[1]})


def remove_repeats(docs: DataFrame, crowd: int = CROWD_ROWS) -> DataFrame:
    """Documents without any byte of a 400-byte string that also starts elsewhere.

    All copies go, the first included; repeats inside one document count, and
    overlapping ones too. Strings are judged on the input. Returns one row per
    input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed stretches) and ``kept``, the remaining bytes, which may cut a
    character. Null counts as empty. Repeated rows are copies of each other, so
    they lose all text of 400 bytes and more. Other columns are ignored.

    `crowd` only decides how common anchors are compared, not what is found.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    spans = repeated_spans(docs, crowd).groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    joined = docs.join(spans.withColumnsRenamed({"doc_id": "id", "version": "same"}), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("same")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_blocks(batches):
            spans = texts.rows.column("spans")
            bounds = np.concatenate([[0], np.cumsum([len(x) if x.is_valid else 0 for x in spans])])
            flat = spans.flatten()
            shift = texts.offsets[:-1][owners(bounds)]
            step = np.zeros(len(texts.data) + 1, np.int64)
            np.add.at(step, flat.field("start").to_numpy() + shift, 1)
            np.add.at(step, np.minimum(flat.field("end").to_numpy() + shift, texts.offsets[1:][owners(bounds)]), -1)
            gone = np.cumsum(step[:-1]) > 0
            fresh = gone.copy()
            fresh[1:] &= ~gone[:-1]
            borders = texts.offsets[:-1][np.diff(texts.offsets) > 0]
            fresh[borders] = gone[borders]
            kept = [texts.data[a:b][~gone[a:b]].tobytes() for a, b in zip(texts.offsets[:-1], texts.offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("doc_id"), pa.array(np.diff(texts.offsets)), pa.array(texts.sums(gone)), pa.array(texts.sums(fresh)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return joined.select("doc_id", "text", "spans").mapInArrow(cut, f"doc_id {doc_type}, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeats removed from the whole ``documents`` table, with a digest of what is left."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
