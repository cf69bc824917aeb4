"""Delivered tab-delimited detection files, parsed with each file's own header.

Spark's CSV reader takes one header for all files, but deliveries differ in
column order and set, so files are handled as lines: ``(file_name, line_no,
line)``. Each data line meets its file's header through an equi-join on
``file_name`` and is split into fields by position in that header. No line
is ever grouped with the rest of its file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.cleaning import TEXT_FIELDS

# Byte-order mark some delivered files start with.
BOM = "\ufeff"


def read_delivered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Files under ``path``, subfolders included, as ``file_name, line_no, line`` (1-based, without the ``\\n``).

    ``file_name`` is the file's full path. Each file is read whole and split
    into lines, so line numbers are exact; this suits delivered files of
    modest size.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(F.col("_metadata.file_path").alias("file_name"), "value")
    body = F.regexp_replace("value", r"\n$", "")
    return files.select("file_name", F.posexplode(F.split(body, "\n", -1)).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line"
    )


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def _unquote(field: Column) -> Column:
    """Empty text is null; a value wrapped in a pair of double quotes loses them."""
    return (
        F.when(field == "", F.lit(None).cast("string"))
        .when(
            (F.length(field) >= 2) & field.startswith('"') & field.endswith('"'),
            field.substr(F.lit(2), F.length(field) - 2),
        )
        .otherwise(field)
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each data line with its file's header and a ``kind``: record, blank or malformed.

    Columns: ``file_name, line_no, line, names`` (the header split on tabs,
    after dropping a trailing carriage return and a leading byte-order
    mark), ``fields`` (the line split on tabs) and ``kind``. A line whose
    file has no header line is malformed.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        F.col("file_name").alias("_file"),
        F.split(F.regexp_replace(_strip_cr(F.col("line")), "^" + BOM, ""), "\t", -1).alias("names"),
    )
    data = lines.where(F.col("line_no") > 1).withColumn("_text", _strip_cr(F.col("line")))
    joined = data.join(headers, data["file_name"] == headers["_file"], "left")
    fields = F.split("_text", "\t", -1)
    kind = (
        F.when(F.col("_text") == "", F.lit("blank"))
        .when(F.col("names").isNull() | (F.size(fields) != F.size("names")), F.lit("malformed"))
        .otherwise(F.lit("record"))
    )
    return joined.select("file_name", "line_no", "line", "names", fields.alias("fields"), kind.alias("kind"))


def records_from_lines(classified: DataFrame, columns: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Well-formed lines as ``file_name, line_no`` and the named text fields (null when the file lacks one)."""
    rec = classified.where(F.col("kind") == "record")

    def field(name: str) -> Column:
        pos = F.array_position("names", F.lit(name))
        return F.when(pos > 0, F.try_element_at("fields", pos.cast("int"))).alias(name)

    # Two projections: the positional lookup once per field, then the
    # unquoting over plain columns, which keeps generated code small.
    picked = rec.select("file_name", "line_no", *[field(c) for c in columns])
    return picked.select("file_name", "line_no", *[_unquote(F.col(c)).alias(c) for c in columns])


def file_report(lines: DataFrame) -> DataFrame:
    """Per delivered file: line counts by kind, header width, and CRLF and byte-order-mark use."""
    classified = classify_lines(lines)
    per_file = classified.groupBy("file_name").agg(
        F.count_if(F.col("kind") == "record").alias("records"),
        F.count_if(F.col("kind") == "blank").alias("blank"),
        F.count_if(F.col("kind") == "malformed").alias("malformed"),
    )
    totals = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max(F.when(F.col("line_no") == 1, F.size(F.split(F.regexp_replace(_strip_cr(F.col("line")), "^" + BOM, ""), "\t", -1)))).cast("int").alias("header_fields"),
        F.bool_or(F.col("line").endswith("\r")).alias("crlf"),
        F.coalesce(F.bool_or(F.when(F.col("line_no") == 1, F.col("line").startswith(BOM))), F.lit(False)).alias("bom"),
    )
    joined = totals.join(per_file, "file_name", "left")
    return joined.select(
        "file_name",
        "lines",
        "header_fields",
        F.coalesce("records", F.lit(0)).alias("records"),
        F.coalesce("blank", F.lit(0)).alias("blank"),
        F.coalesce("malformed", F.lit(0)).alias("malformed"),
        "crlf",
        "bom",
    )
