from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from emberline.operators.cleaning import TEXT_FIELDS
from emberline.plans.common import dated, tagged
from emberline.plans.county_statistics import county_fire_emissions, hot_spots, significant_hot_counties
from emberline.plans.outlines import county_outline_validation
from emberline.sources.tables import read_counties, read_raw
from tests.helpers import assert_same_rows, spark_rows


def test_emissions_follow_from_single_records(spark, odd_dir):
    first = {}
    for r in sorted(read_raw(spark, odd_dir).collect(), key=lambda r: (r.received_at, r.line_id)):
        first.setdefault(tuple(r[f] for f in TEXT_FIELDS), r)
    kept = {r.line_id: r for r in first.values()}
    power = defaultdict(lambda: defaultdict(float))
    for r in dated(tagged(spark, odd_dir)).collect():
        if r.line_id in kept and r.frp is not None:
            power[r.County, r.day][kept[r.line_id].satellite, kept[r.line_id].daynight] += r.frp
    months = defaultdict(list)
    for (county, day), passes in power.items():
        months[county, f"{day:%Y-%m}"].append(sum(passes.values()) / len(passes) * 86400)
    want = [
        {"County": c, "year_month": m, "burning_days": len(e), "energy_mj": sum(e), "biomass_kg": sum(e) * 0.368} for (c, m), e in months.items()
    ]
    assert_same_rows(spark_rows(county_fire_emissions(spark, odd_dir)), want, ["County", "year_month"])


def test_hot_counties_follow_from_outlines_and_totals(spark, odd_dir):
    usable = {r.GEOID for r in county_outline_validation(spark, odd_dir).collect() if r.is_usable}
    corners = {r.GEOID: {(v.x, v.y) for ring in r.geometry for v in ring} for r in read_counties(spark, odd_dir).collect() if r.GEOID in usable}
    totals = dict.fromkeys(sorted(usable), 0.0)
    for r in tagged(spark, odd_dir).select("County", "frp").collect():
        if r.County in usable:
            totals[r.County] += r.frp or 0.0
    holders = defaultdict(set)
    for county, points in corners.items():
        for p in points:
            holders[p].add(county)
    n, mean, spread = len(totals), np.mean(list(totals.values())), np.std(list(totals.values()))
    want = []
    for county, total in totals.items():
        group = set().union(*(holders[p] for p in corners[county]))
        k = len(group)
        z = (sum(totals[c] for c in group) - k * mean) / (spread * math.sqrt((n * k - k * k) / (n - 1)))
        want.append({"GEOID": county, "neighbours": k - 1, "total_frp": total, "z": z, "is_hot": z >= 1.96})
    assert any(r["is_hot"] for r in want)
    assert_same_rows(spark_rows(significant_hot_counties(spark, odd_dir)), want, ["GEOID"])


@pytest.mark.parametrize("totals", [[("a", 5.0)], [("a", 5.0), ("b", 5.0), ("c", 5.0)], [("a", 1.0), ("b", 2.0)], []])
def test_no_score_where_nothing_can_vary(spark, totals):
    pairs = [(a, b) for a in "ab" for b in "ab" if a != b and len(totals) > 1]
    found = hot_spots(spark.createDataFrame(totals, "GEOID string, total_frp double"), spark.createDataFrame(pairs, "GEOID string, other string"))
    assert [(r.z, r.is_hot) for r in found.collect()] == [(None, False)] * len(totals)
