"""Drop lines that many documents repeat, with an index that documents can enter and leave.

The index has two parts. The reference table holds, exactly, how many documents
hold each long line and which is the last of them. Sharded cuckoo filters hold
short fingerprints of the repeated lines only. They are small enough to travel
to every task, so that all other lines are passed over where they are read;
what the filters let through is looked up in the exact table. Both parts take
insertions and deletions: after documents leave, lines repeated only because of
them are kept again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.session import fresh_path, ship_package
from emberline.sources.tables import read_table

MIN_CHARS = 40
MIN_DOCUMENTS = 5
SHARDS = 64
#: Repeated lines up to which the filters go to every task (about 3 bytes each); beyond, all long lines are joined.
MAX_FILTERED_LINES = 20_000_000

_EDGES = " \t\n\v\f\r"


def line_key(line: str) -> bytes | None:
    """What repeated lines share: a digest of the line without white ends and with A-Z as a-z. None if it is short."""
    line = line.strip(_EDGES)
    return hashlib.blake2b(line.encode().lower(), digest_size=16).digest() if len(line) >= MIN_CHARS else None


class CuckooFilter:
    """Approximate set of keys with deletion: no false negatives, about one false positive in 8,000.

    A key's 16-bit fingerprint lies in one of two buckets of four; each bucket
    follows from the other and the fingerprint.
    """

    def __init__(self, capacity: int = 0, slots: np.ndarray | None = None):
        buckets = 1 << max(1, int(capacity * 1.2 / 4)).bit_length()
        self.slots = np.zeros((buckets, 4), np.uint16) if slots is None else slots
        self.random = np.random.default_rng(5)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprints and both buckets of keys given as rows of 16 bytes."""
        words = np.ascontiguousarray(keys).view("<u8").reshape(-1, 2)
        marks = (words[:, 1] >> np.uint64(48)).astype(np.int64)
        marks[marks == 0] = 1
        first = (words[:, 1] & np.uint64(len(self.slots) - 1)).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, bucket, mark):
        return bucket ^ ((mark * 0x5BD1E995 >> 7) & (len(self.slots) - 1))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(keys)
        return ((self.slots[first] == marks[:, None]) | (self.slots[second] == marks[:, None])).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys; False when the filter is full and has to be built anew."""
        for mark, *places in zip(*(x.tolist() for x in self._places(keys)), strict=True):
            for _ in range(500):
                free = [(b, s) for b in places for s in range(4) if not self.slots[b, s]]
                if free:
                    self.slots[free[0]] = mark
                    break
                bucket, slot = places[int(self.random.integers(len(places)))], int(self.random.integers(4))
                mark, self.slots[bucket, slot] = int(self.slots[bucket, slot]), mark
                places = [self._other(bucket, mark)]
            else:
                return False
        return True

    def delete(self, keys: np.ndarray) -> None:
        """Remove keys that were inserted before."""
        for mark, first, second in zip(*(x.tolist() for x in self._places(keys)), strict=True):
            for bucket in (first, second):
                slot = np.flatnonzero(self.slots[bucket] == mark)
                if len(slot):
                    self.slots[bucket, slot[0]] = 0
                    break


def build_filter(keys: np.ndarray) -> CuckooFilter:
    room = len(keys)
    while not (made := CuckooFilter(room)).insert(keys):
        room = 2 * room + 8
    return made


def _key_rows(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint8).reshape(-1, 16)


def line_references(docs: DataFrame) -> DataFrame:
    """Per long line (``key``) the number of documents holding it and the largest ``doc_id`` among them.

    Rows are pre-counted where they are read, so a line in every document
    reaches the shuffle once per batch.
    """
    ship_package(docs.sparkSession)
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[bytes, list] = {}
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                for key in {line_key(x) for x in text.split("\n")} - {None}:
                    held = found.setdefault(key, [0, doc])
                    held[0] += 1
                    held[1] = max(held[1], doc)
            counts, last = zip(*found.values(), strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.binary()), pa.array(counts, pa.int64()), pa.array(last, batch.schema.field("doc_id").type)], ["key", "documents", "last_doc"]
            )

    known = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text")
    return _summed(known.mapInArrow(count, f"key binary, documents long, last_doc {doc_type}"))


def _summed(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(F.sum("documents").alias("documents"), F.max("last_doc").alias("last_doc"))


def add_documents(references: DataFrame, docs: DataFrame) -> DataFrame:
    """The reference table after documents were added."""
    return _summed(references.unionByName(line_references(docs)))


def remove_documents(references: DataFrame, removed: DataFrame, remaining: DataFrame) -> DataFrame:
    """The reference table after documents were removed: exactly that of the `remaining` ones.

    Counts are subtracted. Only lines that lose their last document look for
    the new one among the remaining documents.
    """
    gone = line_references(removed).select("key", F.col("documents").alias("gone"), F.col("last_doc").alias("last_gone"))
    left = references.join(gone, "key", "left").withColumn("documents", F.col("documents") - F.coalesce("gone", F.lit(0))).where("documents > 0")
    orphans = left.where("last_gone = last_doc").select("key")
    heirs = line_references(remaining).join(orphans, "key", "left_semi").select("key", F.col("last_doc").alias("heir"))
    return left.join(heirs, "key", "left").select("key", "documents", F.coalesce("heir", "last_doc").alias("last_doc"))


def repeated_line_filters(repeated: DataFrame) -> dict[int, CuckooFilter]:
    """One cuckoo filter per shard of the keys, each built in its own task."""
    ship_package(repeated.sparkSession)

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        made = build_filter(_key_rows(rows.column("key").to_pylist()))
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "slots": pa.array([made.slots.tobytes()])})

    sharded = repeated.select("key", F.conv(F.hex(F.substring("key", 1, 1)), 16, 10).cast("int").alias("byte"))
    sharded = sharded.select("key", (F.col("byte") % SHARDS).alias("shard"))
    built = sharded.groupBy("shard").applyInArrow(build, "shard int, slots binary").collect()
    return {x.shard: CuckooFilter(slots=np.frombuffer(bytes(x.slots), np.uint16).reshape(-1, 4)) for x in built}


def drop_repeated_lines(docs: DataFrame, references: DataFrame, report: bool = False) -> DataFrame:
    """Documents without the lines that at least five documents hold.

    Lines count by their text without white ends and with A-Z as a-z, from 40
    characters on. The largest ``doc_id`` holding a line keeps it. Every row is
    a document of its own; rows with a null id keep all lines and count for
    none. A null text stays null. Returns the input's columns and, with
    `report`, also ``n_lines`` before dropping and ``n_dropped``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    repeated = references.where(F.col("documents") >= MIN_DOCUMENTS)
    filters = repeated_line_filters(repeated) if repeated.count() <= MAX_FILTERED_LINES else None
    shared = spark.sparkContext.broadcast(filters)
    doc_type, names = docs.schema["doc_id"].dataType.simpleString(), docs.columns

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys: list[bytes] = []
            rows: list[int] = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                held = {line_key(x) for x in text.split("\n")} - {None}
                keys += held
                rows += [row] * len(held)
            taken = np.arange(len(keys))
            if shared.value is not None and keys:
                content = _key_rows(keys)
                passed = np.zeros(len(keys), dtype=bool)
                for shard in np.unique(content[:, 0] % SHARDS).tolist():
                    own = np.flatnonzero(content[:, 0] % SHARDS == shard)
                    passed[own] = shard in shared.value and shared.value[shard].contains(content[own])
                taken = np.flatnonzero(passed)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(np.array(rows, np.int64)[taken])), pa.array([keys[x] for x in taken], pa.binary())], ["doc_id", "key"]
            )

    known = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text")
    holders = known.mapInArrow(candidates, f"doc_id {doc_type}, key binary")
    drops = (
        holders.join(repeated.select("key", "last_doc"), "key")
        .where(F.col("doc_id") != F.col("last_doc"))
        .groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
        .select(F.col("doc_id").alias("line holder"), F.col("keys").alias("keys to drop"))
    )

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, dropped = [], [], []
            for text, keys in zip(batch.column("text").to_pylist(), batch.column("keys to drop").to_pylist(), strict=True):
                before = (text or "").split("\n")
                after = before
                if keys:
                    keys = set(keys)
                    after = [x for x in before if line_key(x) not in keys]
                    text = "\n".join(after)
                texts.append(text)
                lines.append(len(before))
                dropped.append(len(before) - len(after))
            columns = [pa.array(texts, pa.string()) if x == "text" else batch.column(x) for x in names]
            extra = {"n_lines": pa.array(lines, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())} if report else {}
            yield pa.RecordBatch.from_arrays([*columns, *extra.values()], [*names, *extra])

    counts = [T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())] if report else []
    schema = T.StructType([*docs.schema.fields, *counts])
    return docs.join(drops, docs["doc_id"] == drops["line holder"], "left").drop("line holder").mapInArrow(clean, schema)


def stored_references(docs: DataFrame) -> DataFrame:
    """The reference table of documents, written to the shared folder so that it is counted once."""
    path = fresh_path(docs.sparkSession, "line-references")
    line_references(docs).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line dedup of the whole ``documents`` table: counts and a digest of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cleaned = drop_repeated_lines(docs, stored_references(docs), report=True)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
