"""Detection records with fixable faults: mended text and a log of every change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.parsing import WHITESPACE, acq_hour, parse_iso_date, parse_number, read_once
from emberline.operators.cleaning import county_index
from emberline.operators.graph import store
from emberline.operators.spatial import GridIndex, point_status
from emberline.session import fresh_path
from emberline.sources.sinks import write_parquet
from emberline.sources.tables import read_counties, read_raw

REPAIRED_FIELDS = ["x", "y", "acq_date", "acq_time"]

_BLANK = r"[ \t\n\r\f\x0B]*"
DECIMAL_COMMA = rf"^{_BLANK}[+-]?[0-9]+,[0-9]+{_BLANK}\z"
_TIME = r"( ([01][0-9]|2[0-3]):[0-5][0-9])?"
YEAR_FIRST = rf"^([0-9]{{4}})([-/])([0-9]{{1,2}})\2([0-9]{{1,2}}){_TIME}\z"
DAY_FIRST = rf"^([0-9]{{1,2}})([-/])([0-9]{{1,2}})\2([0-9]{{4}}){_TIME}\z"


def decimal_point(text: Column) -> Column:
    """``34,5`` as ``34.5``; other text, lists of numbers included, as it is."""
    return F.when(text.rlike(DECIMAL_COMMA), F.translate(text, ",", ".")).otherwise(text)


def iso_date_text(text: Column) -> Column:
    """A real date in year-first or day-first style, with or without a time, as ``yyyy-MM-dd``; other text as it is."""
    bare = F.btrim(text, F.lit(WHITESPACE))

    def written(pattern: str, year: int, day: int) -> Column:
        part = [F.lpad(F.regexp_extract(bare, pattern, i), n, "0") for i, n in ((year, 4), (3, 2), (day, 2))]
        return F.when(bare.rlike(pattern), F.concat_ws("-", *part))

    date = F.coalesce(written(YEAR_FIRST, 1, 4), written(DAY_FIRST, 4, 1))
    # Most dates are right already and need none of the patterns.
    return F.when(parse_iso_date(text).isNotNull(), text).when(parse_iso_date(date).isNotNull(), date).otherwise(text)


def four_digit_time(text: Column) -> Column:
    """``142`` as ``0142``; text that names no time of day as it is."""
    return F.when(text.rlike(r"^[0-9]{3}\z") & acq_hour(text).isNotNull(), F.concat(F.lit("0"), text)).otherwise(text)


def repaired(raw: DataFrame, index: GridIndex) -> DataFrame:
    """`raw` with mended text, and ``changes``: the fields that changed, with their old and new text.

    Coordinates are exchanged only where that moves a point from no county into
    one. Exchanged points rarely fall into a cell of the index, so the second
    lookup costs little, and no record is shuffled while the index is broadcast.
    """
    old = [F.col(c).alias(f"old_{c}") for c in REPAIRED_FIELDS]
    rest = [c for c in raw.columns if c not in REPAIRED_FIELDS]
    texts = read_once(raw.select(*rest, *old), tx=decimal_point(F.col("old_x")), ty=decimal_point(F.col("old_y")))
    points = read_once(texts, px=parse_number("tx"), py=parse_number("ty"))
    placed = point_status(points, index, "px", "py", located_only=False).withColumnRenamed("inside_keys", "here").drop("border_keys")
    exchanged = point_status(placed, index, "py", "px", located_only=False)
    judged = exchanged.select(*points.columns, ((F.size("here") == 0) & (F.size("inside_keys") > 0)).alias("swap"))
    mended = judged.withColumns(
        {
            "x": F.when(F.col("swap"), F.col("ty")).otherwise(F.col("tx")),
            "y": F.when(F.col("swap"), F.col("tx")).otherwise(F.col("ty")),
            "acq_date": iso_date_text(F.col("old_acq_date")),
            "acq_time": four_digit_time(F.col("old_acq_time")),
        }
    )
    fields = [F.struct(F.lit(c).alias("field"), F.col(f"old_{c}").alias("old_text"), F.col(c).alias("new_text")) for c in REPAIRED_FIELDS]
    changes = F.filter(F.array(*fields), lambda f: ~f["old_text"].eqNullSafe(f["new_text"]))
    return mended.select(*raw.columns, changes.alias("changes"))


def repair_detections(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Mend decimal commas, exchanged coordinates, date styles and short times; return one row per changed field.

    All records, mended or not, are written to `output` as a raw table of the
    same columns. Repairing that table again changes nothing.
    """
    raw = read_raw(spark, tables_dir)
    both = store(repaired(raw, county_index(read_counties(spark, tables_dir))), "repairs")
    write_parquet(both.select(*raw.columns), output or fresh_path(spark, "repaired"))
    return both.select("line_id", F.inline("changes"))
