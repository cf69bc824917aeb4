"""Validation flags and copy detection for raw detection records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.parsing import first_number, parse_iso_date, parse_number
from emberline.operators.cleaning import COVARIATES, TEXT_FIELDS

# Validation flags in the order they are reported as a rejection reason.
FLAGS = ["bad_point", "bad_date", "bad_frp", "bad_covariate"]


def flag_columns() -> dict[str, Column]:
    """The four validation flags of a raw record, as boolean columns.

    * ``bad_point``: a coordinate does not read as a number, or lies outside
      [-180, 180] x [-90, 90].
    * ``bad_date``: ``acq_date`` is not exactly ``yyyy-MM-dd`` naming a real day.
    * ``bad_frp``: the text before the first comma of ``frp`` is not a number.
    * ``bad_covariate``: one of the eight covariates is not a number.
    """
    x, y = parse_number("x"), parse_number("y")
    bad_point = x.isNull() | y.isNull() | ~x.between(-180.0, 180.0) | ~y.between(-90.0, 90.0)
    bad_covariate = F.lit(False)
    for c in COVARIATES:
        bad_covariate = bad_covariate | parse_number(c).isNull()
    return {
        "bad_point": bad_point,
        "bad_date": parse_iso_date("acq_date").isNull(),
        "bad_frp": first_number("frp").isNull(),
        "bad_covariate": bad_covariate,
    }


def with_flags(raw: DataFrame) -> DataFrame:
    """``raw`` plus the four flags and ``is_valid`` (no flag set)."""
    flagged = raw.withColumns(flag_columns())
    return flagged.withColumn("is_valid", ~(F.col("bad_point") | F.col("bad_date") | F.col("bad_frp") | F.col("bad_covariate")))


def first_reason() -> Column:
    """Name of the first failing flag, null for a valid record (needs ``with_flags``)."""
    reason = F.lit(None).cast("string")
    for flag in reversed(FLAGS):
        reason = F.when(F.col(flag), F.lit(flag)).otherwise(reason)
    return reason


def first_arrivals(raw: DataFrame) -> DataFrame:
    """One row per group of copies (equal text in all 17 fields, null equal to null).

    Columns: the 17 fields, ``line_id`` and ``received_at`` of the earliest
    copy (ties to the smallest ``line_id``) and ``copies``. A hash
    aggregation with map-side partial aggregation, so even a very large group
    of copies leaves each task as one partial row.
    """
    grouped = raw.groupBy(*TEXT_FIELDS).agg(
        F.min(F.struct("received_at", "line_id")).alias("first"), F.count(F.lit(1)).alias("copies")
    )
    return grouped.select(
        F.col("first.line_id").alias("line_id"),
        F.col("first.received_at").alias("received_at"),
        *TEXT_FIELDS,
        "copies",
    )
