"""From raw documents to token ids: the corpus pipeline.

Five stages, in order: documents of poor quality go, lines that many documents
repeat go, one document of each group of near copies stays, documents holding
benchmark text go, and what is left is encoded. Every stage's result is written
as Parquet to the shared folder and read back, so a later failure repeats one
stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.compression_quality import keep_good_documents
from emberline.llm.decontamination import drop_contaminated
from emberline.llm.line_dedup import drop_repeated_lines, stored_references
from emberline.llm.near_duplicates import keep_one_of_each
from emberline.llm.token_counts import tokenizer_file
from emberline.llm.token_ids import encode_documents
from emberline.operators.graph import store
from emberline.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without widely repeated lines; ``n_chars`` follows the text."""
    cleaned = drop_repeated_lines(docs, stored_references(docs))
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark text."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packed token ids of every document left."""
    return encode_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", quality),
    ("lines", lines),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
