"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant computes the same table as the job of the same name, over
views named after the tables (``fire_points_raw``, ``counties``). The tests
run them in DuckDB and compare with the Spark jobs; they are independent
statements of the rules, not the code path the jobs use.
"""

from __future__ import annotations

_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _num(text: str) -> str:
    t = f"trim({text}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"
    v = f"TRY_CAST({t} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') AND isfinite({v}) THEN {v} END)"


def _frp(text: str) -> str:
    return _num(f"split_part({text}, ',', 1)")


def _day(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) END)"


_COVARIATES = ["ELEV_mean", "SLP_mean", "EVT_mean", "EVH_mean", "CH_mean", "TEMP_ave", "TEMP_min", "TEMP_max"]
_BAD_COVARIATE = " OR ".join(f"{_num(c)} IS NULL" for c in _COVARIATES)
_BAD_POINT = f"({_num('x')} IS NULL OR {_num('y')} IS NULL OR {_num('x')} NOT BETWEEN -180 AND 180 OR {_num('y')} NOT BETWEEN -90 AND 90)"

VALIDATION_FLAGS_SQL = f"""
SELECT line_id,
       bad_point, bad_date, bad_frp, bad_covariate,
       NOT (bad_point OR bad_date OR bad_frp OR bad_covariate) AS is_valid
FROM (
  SELECT line_id,
         {_BAD_POINT} AS bad_point,
         {_day('acq_date')} IS NULL AS bad_date,
         {_frp('frp')} IS NULL AS bad_frp,
         ({_BAD_COVARIATE}) AS bad_covariate
  FROM fire_points_raw
)
"""

DAILY_TOTALS_SQL = f"""
SELECT d AS acq_date, count(*) AS records, sum(f) AS total_frp,
       count(*) FILTER (WHERE daynight = 'D') AS day_records,
       count(*) FILTER (WHERE daynight = 'N') AS night_records
FROM (SELECT {_day('acq_date')} AS d, {_frp('frp')} AS f, daynight FROM fire_points_raw)
WHERE d IS NOT NULL
GROUP BY d
"""

ARRIVAL_LATENESS_SQL = f"""
SELECT strftime(d, '%Y-%m') AS acq_month, count(*) AS records,
       count(*) FILTER (WHERE late <= 0) AS same_day,
       count(*) FILTER (WHERE late >= 1) AS late,
       count(*) FILTER (WHERE late >= 8) AS very_late,
       CAST(max(late) AS INTEGER) AS max_lateness
FROM (
  SELECT {_day('acq_date')} AS d,
         date_diff('day', {_day('acq_date')}, CAST(timezone('UTC', received_at) AS DATE)) AS late
  FROM fire_points_raw
)
WHERE d IS NOT NULL
GROUP BY 1
"""

SATELLITE_SUMMARY_SQL = f"""
SELECT satellite, instrument, count(*) AS records, count(f) AS frp_records,
       avg(f) AS mean_frp, max(f) AS max_frp, min(d) AS first_date, max(d) AS last_date
FROM (SELECT satellite, instrument, {_frp('frp')} AS f, {_day('acq_date')} AS d FROM fire_points_raw)
GROUP BY satellite, instrument
"""

ACQ_HOUR_PROFILE_SQL = f"""
SELECT h AS hour, count(*) AS records, avg(f) AS mean_frp,
       count(*) FILTER (WHERE daynight = 'N') / count(*) AS night_share
FROM (
  SELECT CASE WHEN regexp_full_match(acq_time, '[0-9]{{3,4}}')
              AND CAST(substr(lpad(acq_time, 4, '0'), 1, 2) AS INTEGER) <= 23
              AND CAST(substr(lpad(acq_time, 4, '0'), 3, 2) AS INTEGER) <= 59
         THEN CAST(substr(lpad(acq_time, 4, '0'), 1, 2) AS INTEGER) END AS h,
         {_frp('frp')} AS f, daynight
  FROM fire_points_raw
)
WHERE h IS NOT NULL
GROUP BY h
"""

FIRST_ARRIVALS_SQL = """
SELECT arg_min(line_id, (received_at, line_id)) AS line_id,
       min(received_at) AS received_at,
       count(*) AS copies
FROM fire_points_raw
GROUP BY x, y, acq_date, frp, acq_time, satellite, instrument, confidence, daynight,
         ELEV_mean, SLP_mean, EVT_mean, EVH_mean, CH_mean, TEMP_ave, TEMP_min, TEMP_max
"""

COUNTY_LOOKUP_SQL = """
SELECT GEOID, NAME, NAMELSAD FROM counties WHERE NAME = 'Ember Valley' AND STATEFP = '06'
"""

FRP_HISTOGRAM_SQL = f"""
SELECT CASE WHEN f < 0 THEN -1.0 WHEN f < 1 THEN 0.0
            ELSE pow(2.0, floor(log2(f)) + CASE WHEN pow(2.0, floor(log2(f)) + 1) <= f THEN 1
                                                 WHEN pow(2.0, floor(log2(f))) > f THEN -1 ELSE 0 END) END AS bin_low,
       count(*) AS records, sum(f) AS total_frp
FROM (SELECT {_frp('frp')} AS f FROM fire_points_raw)
WHERE f IS NOT NULL
GROUP BY 1
"""
