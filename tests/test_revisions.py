from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from emberline.operators.cleaning import PREPARED_COLUMNS, clean_detections, tag_detections
from emberline.plans import revisions
from emberline.plans.maintenance import month_part, refresh_partitions
from emberline.sources.tables import read_counties, read_raw


def _tags(spark, folder, counties) -> set:
    return {(x.line_id, x.County) for x in tag_detections(clean_detections(read_raw(spark, folder)), counties).select("line_id", "County").collect()}


def _files(spark, table) -> set:
    return {x.file for x in spark.read.parquet(table).select(F.input_file_name().alias("file")).distinct().collect()}


@pytest.fixture(scope="module")
def revised(spark, small_dir):
    """One county gone, one moved a little, one that takes over its neighbour's name."""
    counties = read_counties(spark, small_dir)
    busy = [x.County for x in tag_detections(clean_detections(read_raw(spark, small_dir)), counties).groupBy("County").count().orderBy(F.desc("count")).limit(3).collect()]
    moved = F.transform("geometry", lambda ring: F.transform(ring, lambda p: F.struct((p["x"] + 0.05).alias("x"), p["y"].alias("y"))))
    return counties.where(F.col("GEOID") != busy[0]).withColumns(
        {"geometry": F.when(F.col("GEOID") == busy[1], moved).otherwise(F.col("geometry")),
         "GEOID": F.when(F.col("GEOID") == busy[2], "99999").otherwise(F.col("GEOID"))}
    )


def test_retagging_equals_tagging_anew(spark, small_dir, revised, scratch_dir):
    counties, table = read_counties(spark, small_dir), f"{scratch_dir}/prepared"
    old, new = _tags(spark, small_dir, counties), _tags(spark, small_dir, revised)
    rows = tag_detections(clean_detections(read_raw(spark, small_dir)), counties).select(*PREPARED_COLUMNS, month_part(F.col("acq_date")).alias("part"))
    refresh_partitions(rows, table)
    changes = revisions.retag_revised_outlines(spark, small_dir, revised, table).collect()
    want = {(*x, "removed") for x in old - new} | {(*x, "added") for x in new - old}
    assert len(changes) == len(want) and {tuple(x) for x in changes} == want and {x.change for x in changes} == {"added", "removed"}
    stored = spark.read.parquet(table).select("line_id", "County").collect()
    assert Counter(map(tuple, stored)) == Counter(new)
    files = _files(spark, table)
    revisions.retag_revised_outlines(spark, small_dir, revised, table)
    assert _files(spark, table) == files
    swapped = revisions.tag_changes(clean_detections(read_raw(spark, small_dir)), revised, counties)
    assert {(x.line_id, x.County, x.change) for x in swapped.collect()} == {(*x, "added") for x in old - new} | {(*x, "removed") for x in new - old}
    assert revisions.tag_changes(clean_detections(read_raw(spark, small_dir)), counties, counties).isEmpty()


def test_a_month_that_loses_all_rows(spark, scratch_dir):
    numbers = ", ".join(f"{c} double" if c not in ("line_id", "acq_date", "acq_time", "County") else f"{c} {'long' if c == 'line_id' else 'string'}" for c in PREPARED_COLUMNS)
    row = {c: 0.5 for c in PREPARED_COLUMNS} | {"acq_time": None, "County": "a"}
    rows = [row | {"line_id": i, "acq_date": day, "part": day and day[:7]} for i, day in enumerate(["2020-01-05", None, "2020-02-05"])]
    table = spark.createDataFrame(rows, f"{numbers}, part string")
    refresh_partitions(table, f"{scratch_dir}/t")
    changes = table.where("line_id < 2").withColumn("change", F.lit("removed"))
    assert set(revisions.apply_tag_changes(spark, changes, f"{scratch_dir}/t")) == {"2020-01", None}
    assert [x.line_id for x in spark.read.parquet(f"{scratch_dir}/t").collect()] == [2]
    assert revisions.apply_tag_changes(spark, changes, f"{scratch_dir}/t") == []


def test_published_totals(spark, small_dir):
    from emberline.operators.validation import first_arrivals

    raw = first_arrivals(read_raw(spark, small_dir))
    firsts = {x.line_id: x for x in clean_detections(raw, ["line_id", "received_at"]).select("line_id", "acq_date", "frp", F.unix_micros("received_at").alias("at")).collect()}
    want = {}
    for line_id, county in _tags(spark, small_dir, read_counties(spark, small_dir)):
        x = firsts.get(line_id)
        try:
            day = dt.date.fromisoformat(x.acq_date) if x and x.acq_date and len(x.acq_date) == 10 else None
        except ValueError:
            day = None
        if day is None:
            continue
        end = dt.datetime(day.year + day.month // 12, day.month % 12 + 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1e6
        found = want.setdefault((county, f"{day:%Y-%m}"), [0, 0, 0.0, 0.0])
        late = x.at >= end
        found[late] += 1
        found[2 + late] += x.frp or 0.0
    rows = revisions.published_total_revisions(spark, small_dir).collect()
    found = {(x.County, x.year_month): [x.published_detections, x.late_detections, x.published_total, x.late_total] for x in rows}
    assert found == {k: [v[0], v[1], pytest.approx(v[2]), pytest.approx(v[3])] for k, v in want.items()}
    assert all(x.final_total == x.published_total + x.late_total for x in rows) and sum(x.late_detections for x in rows) > 0
