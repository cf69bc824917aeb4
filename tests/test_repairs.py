from __future__ import annotations

from pyspark.sql import functions as F

from emberline.operators.cleaning import county_index
from emberline.plans.repairs import repair_detections, repaired
from emberline.sources.tables import read_counties, read_raw

BOX = [(-120.0, 40.0), (-120.0, 44.0), (-110.0, 44.0), (-110.0, 40.0), (-120.0, 40.0)]

# Deliberately damaged records, made up for the test: x, y, date, time, and the repaired text of all four.
RECORDS = [
    (("-115.5", "42", "2019-07-04", "1342"), ("-115.5", "42", "2019-07-04", "1342")),
    (("-115,5", " 42,25 ", "2019-7-4", "142"), ("-115.5", " 42.25 ", "2019-07-04", "0142")),
    (("42", "-115.5", "04/07/2019", "960"), ("-115.5", "42", "2019-07-04", "960")),
    (("42,5", "-115,5", "2019/07/04 23:59", "0"), ("-115.5", "42.5", "2019-07-04", "0")),
    (("41", "-100", "2019-02-30", "1420"), ("41", "-100", "2019-02-30", "1420")),
    (("1,2,3", "12..5", "4-7/2019", " 142"), ("1,2,3", "12..5", "4-7/2019", " 142")),
    ((None, "42", None, None), (None, "42", None, None)),
    (("-120", "42", " 2019-07-04\t", "000"), ("-120", "42", "2019-07-04", "0000")),
    (("bad", ",5", "2019-07-04 24:00", "12a"), ("bad", ",5", "2019-07-04 24:00", "12a")),
    (("1e300", "-1e300", "31-12-2020 00:00", ""), ("1e300", "-1e300", "2020-12-31", "")),
]
FIELDS = ["x", "y", "acq_date", "acq_time"]


def _index(spark):
    return county_index(spark.createDataFrame([("1", [BOX])], "GEOID string, geometry array<array<struct<x:double,y:double>>>"))


def test_each_fault_is_mended_and_logged(spark):
    rows = [(i, *old, "kept") for i, (old, _) in enumerate(RECORDS)]
    raw = spark.createDataFrame(rows, "line_id long, x string, y string, acq_date string, acq_time string, frp string")
    found = {r.line_id: r for r in repaired(raw, _index(spark)).collect()}
    assert len(found) == len(RECORDS)
    for i, (old, new) in enumerate(RECORDS):
        assert tuple(found[i][f] for f in FIELDS) == new and found[i].frp == "kept"
        assert [tuple(c) for c in found[i].changes] == [(f, a, b) for f, a, b in zip(FIELDS, old, new) if a != b]


def test_repairing_twice_changes_nothing_more(spark, odd_dir, scratch_dir):
    log = repair_detections(spark, odd_dir, f"{scratch_dir}/repaired").collect()
    raw, again = read_raw(spark, odd_dir), spark.read.parquet(f"{scratch_dir}/repaired")
    assert {r.field for r in log} == set(FIELDS) and len({(r.line_id, r.field) for r in log}) == len(log)
    assert again.columns == raw.columns and again.count() == raw.count()
    assert repaired(again, county_index(read_counties(spark, odd_dir))).where(F.size("changes") > 0).isEmpty()
    rest = [c for c in raw.columns if c not in FIELDS]
    assert raw.select(rest).exceptAll(again.select(rest)).isEmpty()


def test_the_raw_table_is_read_once(spark, odd_dir):
    plan = repaired(read_raw(spark, odd_dir), _index(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [line_id") == 1
