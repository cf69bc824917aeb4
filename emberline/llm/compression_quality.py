"""Quality rules by compression: text that compresses far too well or hardly at all is rejected.

Repetitive text (boilerplate, loops, keyword spam) shrinks much more than
prose, encoded or random data much less. How far prose shrinks depends on its
length, so every length band has its own limits. A document can also hide a bad
part in good text; fixed chunks are therefore judged on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from emberline.llm.bytespans import NON_WHITE, Texts, byte_class, code_numbers, code_spans, lines, owners, runs, text_blocks, totals
from emberline.session import ship_package
from emberline.sources.tables import read_table

#: Texts of fewer bytes than the first value have a zstandard ratio between the other two.
DOCUMENT_BANDS = ((256, 0.0, 3.0), (1024, 1.1, 3.0), (4096, 1.35, 3.5), (16384, 1.45, 4.0), (float("inf"), 1.5, 5.0))
CHUNK_BYTES = 4096
CHUNK_BAND = (1.35, 3.5)
#: A document goes when chunks outside the band make up at least this share of its bytes.
BAD_CHUNK_SHARE = 0.25
LEVEL = 3

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
_FIRST_BYTES = byte_class((0x00, 0x7F), (0xC0, 0xFF))


def repeated_words(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Marks the words in three-word windows that their text holds more than once."""
    covered = np.zeros(len(codes), dtype=bool)
    if len(codes) < 3:
        return covered
    text, kinds = owners(bounds), int(codes.max()) + 1
    pairs = code_numbers(codes[:-1] * kinds + codes[1:])
    windows = code_numbers(pairs[:-1] * kinds + codes[2:])
    inside = np.flatnonzero(text[:-2] == text[2:])
    keys = code_numbers(windows[inside] * len(bounds) + text[inside])
    again = inside[np.bincount(keys)[keys] > 1] if len(keys) else inside
    for shift in range(3):
        covered[again + shift] = True
    return covered


def repeated_lines(texts: Texts, is_word: np.ndarray) -> np.ndarray:
    """Per text, the lines holding a word that equal an earlier line."""
    starts, ends, bounds = lines(texts)
    codes, _ = code_spans(texts.data, starts, ends)
    written = np.zeros(len(is_word) + 1, np.int64)
    np.cumsum(is_word, out=written[1:])
    keys = codes * len(bounds) + owners(bounds)
    first = np.zeros(len(keys), dtype=bool)
    first[np.unique(keys, return_index=True)[1]] = True
    return totals(~first & (written[ends] > written[starts]), bounds)


def compression_ratios(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Per text: bytes over compressed bytes, and the share of its bytes in chunks outside the chunk band.

    A text longer than one chunk is judged to its end: its last bytes are
    judged as part of its final `CHUNK_BYTES` bytes.
    """
    packer = zstandard.ZstdCompressor(level=LEVEL)
    whole, bad = np.ones(len(texts)), np.zeros(len(texts))
    content = memoryview(np.ascontiguousarray(texts.data))
    low, high = CHUNK_BAND
    for i, (start, end) in enumerate(zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist(), strict=True)):
        if start == end:
            continue
        whole[i] = (end - start) / len(packer.compress(content[start:end]))
        if end - start > CHUNK_BYTES:
            for cut in range(start, end, CHUNK_BYTES):
                first = min(cut, end - CHUNK_BYTES)
                if not low <= CHUNK_BYTES / len(packer.compress(content[first : first + CHUNK_BYTES])) <= high:
                    bad[i] += min(CHUNK_BYTES, end - cut) / (end - start)
    return whole, bad


def judge(texts: Texts) -> dict[str, np.ndarray]:
    """The measures and verdicts of one block of texts."""
    is_word = NON_WHITE[texts.data]
    starts, ends, bounds = runs(is_word, texts.offsets)
    codes, _ = code_spans(texts.data, starts, ends)
    n_words = np.diff(bounds)
    n_repeat = totals(repeated_words(codes, bounds), bounds)
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED_PERCENT * n_words)
    ratio, bad_chunks = compression_ratios(texts)
    limits = np.array(DOCUMENT_BANDS)
    band = np.searchsorted(limits[:, 0], np.diff(texts.offsets), side="right")
    in_band = (ratio >= limits[band, 1]) & (ratio <= limits[band, 2])
    return {
        "n_words": n_words,
        "word_chars": texts.sums(is_word & _FIRST_BYTES[texts.data]),
        "n_symbols": texts.sums(SYMBOLS[texts.data]),
        "n_dup_lines": repeated_lines(texts, is_word),
        "n_repeat_words": n_repeat,
        "base_failed": failed,
        "kept": ~failed & in_band & (bad_chunks < BAD_CHUNK_SHARE),
        "zstd_ratio": ratio,
        "bad_chunk_share": bad_chunks,
    }


def quality_report(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document, one row per input row.

    Words are runs of anything but ASCII white space. ``base_failed`` marks
    texts of too few words or with too many words in repeated three-word
    windows; ``kept`` also asks for compression ratios inside the bands. A null
    or empty text has no words and fails. Repeated rows and null ids are kept
    as they are; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_blocks(batches):
            found = judge(texts)
            yield pa.RecordBatch.from_arrays([texts.rows.column("doc_id"), *map(pa.array, found.values())], ["doc_id", *found])

    return docs.select("doc_id", "text").mapInArrow(
        report,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, kept boolean, zstd_ratio double, bad_chunk_share double",
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of documents that pass, with all their columns."""
    ship_package(docs.sparkSession)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_blocks(batches):
            yield texts.rows.filter(pa.array(judge(texts)["kept"]))

    return docs.mapInArrow(passing, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality report of the whole ``documents`` table."""
    return quality_report(read_table(spark, tables_dir, "documents"))
