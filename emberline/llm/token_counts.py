"""Exact token counts at every prefix of a text.

The running count after each word is stored once; any question about a prefix
or a budget is then a lookup, plus the encoding of at most one cut word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from emberline.llm.bpe import Vocabulary, vocabulary
from emberline.llm.bytespans import NON_WHITE, code_spans, runs, text_blocks
from emberline.session import ship_package
from emberline.sources.tables import read_table

CONTEXT_TOKENS = 2048


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class PrefixCounts:
    """Token counts of all prefixes of one text, in UTF-8 bytes.

    ``ends[i]`` is where word i ends and ``counts[i + 1]`` the tokens up to there.
    """

    def __init__(self, text: str, words: Vocabulary):
        self.data = text.encode()
        content = np.frombuffer(self.data, np.uint8)
        self.starts, self.ends, _ = runs(NON_WHITE[content], np.array([0, len(content)]))
        each = [len(words.encode_chunk(self.data[a:b])) for a, b in zip(self.starts, self.ends, strict=True)]
        self.counts = np.concatenate([[0], np.cumsum(each, dtype=np.int64)])
        self.words = words

    def count(self, end: int) -> int:
        """Tokens of the text's first `end` bytes, which must not split a character."""
        whole = int(np.searchsorted(self.ends, end, side="right"))
        cut = self.data[self.starts[whole] : end] if whole < len(self.starts) else b""
        return int(self.counts[whole]) + len(self.words.encode(cut.decode()))

    def fitting(self, budget: int) -> int:
        """Bytes up to the end of the last word that a token budget still holds."""
        whole = int(np.searchsorted(self.counts, budget, side="right")) - 1
        return len(self.data) if whole == len(self.ends) else int(self.ends[whole - 1]) if whole else 0


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Tokens per document and how much of it fits a context of `limit` tokens.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_tokens``,
    ``over_limit`` and ``fitting_bytes``, the length of the longest run of whole
    words from the start that has at most `limit` tokens (all of a text within
    the limit). A null text counts as empty: 0 bytes, 0 tokens. Repeated rows
    and null ids are kept as they are; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(definition.value)
        for texts in text_blocks(batches):
            starts, ends, bounds = runs(NON_WHITE[texts.data], texts.offsets)
            codes, chunks = code_spans(texts.data, starts, ends)
            used = np.flatnonzero(np.bincount(codes, minlength=len(chunks)))
            each = np.zeros(len(chunks), np.int64)
            each[used] = [len(words.encode_chunk(x)) for x in chunks.take(pa.array(used)).to_pylist()]
            counts = np.zeros(len(codes) + 1, np.int64)
            np.cumsum(each[codes], out=counts[1:])
            before, after = counts[bounds[:-1]], counts[bounds[1:]]
            whole = np.searchsorted(counts, before + limit, side="right") - 1
            over = after - before > limit
            cut = np.where(whole > bounds[:-1], np.append(ends, 0)[whole - 1] - texts.offsets[:-1], 0)
            size = np.diff(texts.offsets)
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("doc_id"), pa.array(size), pa.array(after - before), pa.array(over), pa.array(np.where(over, cut, size))],
                ["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_bytes"],
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean, fitting_bytes long"
    return docs.select("doc_id", "text").mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the whole ``documents`` table with the word-level vocabulary."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
