"""Writers for job outputs: Parquet tables and CSV reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
) -> None:
    """Write a Parquet table, replacing earlier output by default.

    A rerun after a failed run rewrites the whole table, so the result does
    not depend on how far the failed run got.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV parts with a header row; fails when ``path`` exists."""
    df.write.mode("errorifexists").option("header", True).csv(path)


def write_csv_single(df: DataFrame, path: str) -> None:
    """One CSV file with a header, rows in ``df``'s order; fails when ``path`` exists.

    Meant for aggregated reports: all rows pass through one task.
    """
    df.coalesce(1).write.mode("errorifexists").option("header", True).csv(path)
