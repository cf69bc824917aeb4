"""Encode documents to token ids and decode them again.

Ids are packed as little-endian unsigned 32-bit integers, the layout in which
training jobs map token files into memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.bpe import vocabulary
from emberline.llm.bytespans import NON_WHITE, code_spans, runs, text_blocks
from emberline.llm.token_counts import tokenizer_file
from emberline.session import ship_package
from emberline.sources.tables import read_table


def encode_documents(docs: DataFrame, tokenizer: str, decode: bool = False) -> DataFrame:
    """Token ids of every text, without added begin or end tokens.

    Returns one row per input row with ``doc_id`` and ``token_ids`` (packed),
    and with `decode` also ``decoded``: the tokens of those ids joined as the
    vocabulary's decoder joins them. A null or empty text has no ids and
    decodes to an empty text. Repeated rows and null ids are kept as they are;
    other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(definition.value)
        strings = words.token_bytes()
        for texts in text_blocks(batches):
            starts, ends, bounds = runs(NON_WHITE[texts.data], texts.offsets)
            codes, chunks = code_spans(texts.data, starts, ends)
            used = np.flatnonzero(np.bincount(codes, minlength=len(chunks)))
            packed = [b""] * len(chunks)
            for code, chunk in zip(used.tolist(), chunks.take(pa.array(used)).to_pylist(), strict=True):
                packed[code] = np.array(words.encode_chunk(chunk), "<u4").tobytes()
            codes, bounds = codes.tolist(), bounds.tolist()
            ids = [b"".join([packed[x] for x in codes[a:b]]) for a, b in zip(bounds, bounds[1:])]
            columns = [texts.rows.column("doc_id"), pa.array(ids, pa.binary())]
            if decode:
                columns.append(pa.array([b" ".join([strings[x] for x in np.frombuffer(one, "<u4").tolist()]) for one in ids], pa.binary()).cast(pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token_ids", "decoded"][: len(columns)])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, token_ids binary" + ", decoded string" * decode
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the ids and of the decoded text of every document."""
    coded = encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), decode=True)
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
