"""Jobs over the exported day-ahead load series (``load_records``).

The pooled day-ahead model reads this series: one load per station and
quarter-hour as text, with weather. The jobs read the load as numbers,
keep the usable rows, build the model's features and sample index, and
backtest a previous-day stand-in on each station's last day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.config import (
    KEY, POOLED_FEATURES, POOLED_FUTURE, POOLED_PAST, POOLED_TS, TRAIN_SHARE,
)
from loadcast.operators import dayahead as da
from loadcast.operators import quality, series
from loadcast.operators.cleaning import sigma_clip
from loadcast.plans.merged import MERGED_SERIES_CTE, merged_series
from loadcast.sources import tables


def coerce_load_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every exported row with its load text read as a number (else NULL)."""
    return da.with_load(tables.load_records(spark, folder)).select(
        KEY, POOLED_TS, "load_discharge_delta", "load")


def pooled_complete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows with a readable load and complete weather."""
    return da.complete_rows(tables.load_records(spark, folder))


def distinct_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct exported rows, one per (station, slot), with the numeric load."""
    df = da.with_load(da.distinct_records(tables.load_records(spark, folder)))
    return df.select(KEY, POOLED_TS, "load")


def sigma_clip_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load clipped to the station's mean +/- 3 sample standard deviations."""
    return sigma_clip(distinct_loads(spark, folder), "load").select(KEY, POOLED_TS, "load")


def pooled_load_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-filled load with its lags and trailing means and deviations."""
    out = da.load_windows(distinct_loads(spark, folder))
    return out.select(KEY, POOLED_TS, "load", *[c for c in POOLED_FEATURES if c.startswith("load_")])


def encode_stations(spark: SparkSession, folder: str) -> DataFrame:
    """0-based code of each station with usable rows, in text order of ids."""
    return series.text_rank(pooled_complete_rows(spark, folder), KEY, "station_enc")


def pooled_features(spark: SparkSession, folder: str) -> DataFrame:
    """The pooled model's 20 features and target per station and slot."""
    return da.pooled_features(tables.load_records(spark, folder),
                              tables.holiday_dates(spark, folder))


def direct_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Index of the 480-in, 96-out windows per station with their split."""
    return da.window_index(pooled_complete_rows(spark, folder), POOLED_PAST, POOLED_FUTURE,
                           TRAIN_SHARE, POOLED_TS)


def holdout_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's last 576 usable rows: 480 of context, 96 of truth."""
    return da.holdout_tail(pooled_complete_rows(spark, folder)).select(
        KEY, POOLED_TS, "pos", "role", "load")


def backtest_points(spark: SparkSession, folder: str) -> DataFrame:
    return da.previous_day_points(da.holdout_tail(pooled_complete_rows(spark, folder)))


def station_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Per-station percent MAPE and RMSE of the previous-day stand-in."""
    return da.station_errors(backtest_points(spark, folder))


def fleet_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet-wide percent MAPE and RMSE of the previous-day stand-in."""
    return da.fleet_errors(backtest_points(spark, folder))


def history_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: history sizes and whether they allow each use.

    Stations too short to forecast or train are reported, not rejected.
    """
    return quality.history_eligibility(merged_series(spark, folder),
                                       pooled_complete_rows(spark, folder))


# ======================================================== oracle SQL (DuckDB)

LOAD_CTE = r"""loads AS (
  SELECT *, CASE WHEN regexp_full_match(load_discharge_delta,
      '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
    THEN CAST(trim(load_discharge_delta, E' \t\n\r\f\v') AS DOUBLE) END AS load
  FROM load_records
), dloads AS (
  SELECT DISTINCT * FROM loads
), complete AS (
  SELECT station_ref_id, energy_date, load, temp, humidity, windSpeed FROM dloads
  WHERE load IS NOT NULL AND temp IS NOT NULL AND humidity IS NOT NULL AND windSpeed IS NOT NULL
)"""

COERCE_LOAD_TEXT_SQL = f"""WITH {LOAD_CTE}
SELECT station_ref_id, energy_date, load_discharge_delta, load FROM loads"""

POOLED_COMPLETE_ROWS_SQL = f"WITH {LOAD_CTE} SELECT * FROM complete"

SIGMA_CLIP_LOAD_SQL = f"""WITH {LOAD_CTE}, s AS (
  SELECT station_ref_id, avg(load) AS m, stddev_samp(load) AS sd FROM dloads GROUP BY 1
)
SELECT d.station_ref_id, d.energy_date,
  CASE WHEN s.sd > 0 AND d.load < s.m - 3 * s.sd THEN s.m - 3 * s.sd
       WHEN s.sd > 0 AND d.load > s.m + 3 * s.sd THEN s.m + 3 * s.sd
       ELSE d.load END AS load
FROM dloads d JOIN s USING (station_ref_id)"""


def _load_windows_sql() -> str:
    lags = ", ".join(f"lag(load, {n}) OVER w AS load_lag{n}" for n in (1, 4, 24, 96))
    means = ", ".join(
        f"avg(load) OVER (w ROWS {n - 1} PRECEDING) AS load_ma{n}" for n in (4, 24, 96))
    stds = ", ".join(
        f"stddev_samp(load) OVER (w ROWS {n - 1} PRECEDING) AS load_std{n}" for n in (4, 24, 96))
    return f"""WITH {LOAD_CTE}, filled AS (
  SELECT station_ref_id, energy_date,
    last_value(load IGNORE NULLS) OVER (PARTITION BY station_ref_id ORDER BY energy_date
      ROWS UNBOUNDED PRECEDING) AS load
  FROM dloads
)
SELECT station_ref_id, energy_date, load, {lags}, {means}, {stds}
FROM filled WINDOW w AS (PARTITION BY station_ref_id ORDER BY energy_date)"""


POOLED_LOAD_WINDOWS_SQL = _load_windows_sql()

ENCODE_STATIONS_SQL = f"""WITH {LOAD_CTE}
SELECT station_ref_id, CAST(row_number() OVER (ORDER BY station_ref_id) - 1 AS INT) AS station_enc
FROM (SELECT DISTINCT station_ref_id FROM complete)"""

DIRECT_SAMPLES_SQL = f"""WITH {LOAD_CTE}, r AS (
  SELECT station_ref_id, energy_date,
    row_number() OVER (PARTITION BY station_ref_id ORDER BY energy_date) - 1 AS i,
    count(*) OVER (PARTITION BY station_ref_id) - 575 AS n_win,
    lead(energy_date, 479) OVER (PARTITION BY station_ref_id ORDER BY energy_date) AS past_end,
    lead(energy_date, 480) OVER (PARTITION BY station_ref_id ORDER BY energy_date) AS target_start,
    lead(energy_date, 575) OVER (PARTITION BY station_ref_id ORDER BY energy_date) AS target_end
  FROM complete
)
SELECT station_ref_id, CAST(i AS INT) AS sample, energy_date AS past_start, past_end,
  target_start, target_end,
  CASE WHEN i < floor(0.8 * n_win) THEN 'train' ELSE 'validation' END AS split
FROM r WHERE n_win > 0 AND i < n_win"""

HOLDOUT_CTE = f"""{LOAD_CTE}, t AS (
  SELECT *, row_number() OVER (PARTITION BY station_ref_id ORDER BY energy_date DESC) AS back,
    count(*) OVER (PARTITION BY station_ref_id) AS n
  FROM complete
), tail AS (
  SELECT station_ref_id, energy_date, CAST(577 - back AS INT) AS pos,
    CASE WHEN 577 - back <= 480 THEN 'context' ELSE 'truth' END AS role, load
  FROM t WHERE n >= 576 AND back <= 576
), pts AS (
  SELECT a.station_ref_id, a.load AS a, p.load AS p
  FROM tail a JOIN tail p ON a.station_ref_id = p.station_ref_id AND p.pos = a.pos - 96
  WHERE a.pos > 480
)"""

HOLDOUT_TAIL_SQL = f"WITH {HOLDOUT_CTE} SELECT * FROM tail"

STATION_ERRORS_SQL = f"""WITH {HOLDOUT_CTE}, g AS (
  SELECT station_ref_id, p, a, CASE WHEN a = 0 THEN 0.000001 ELSE a END AS ag FROM pts
)
SELECT station_ref_id,
  100 * avg(abs(ag - p) / greatest(abs(ag), 2.220446049250313e-16)) AS mape_pct,
  sqrt(avg((a - p) * (a - p))) AS rmse, count(*) AS points
FROM g GROUP BY station_ref_id"""

FLEET_ERRORS_SQL = f"""WITH {HOLDOUT_CTE}
SELECT 100 * avg(abs(a - p) / greatest(abs(a), 2.220446049250313e-16)) AS mape_pct,
  sqrt(avg((a - p) * (a - p))) AS rmse, count(*) AS points,
  count(DISTINCT station_ref_id) AS stations
FROM pts"""

HISTORY_ELIGIBILITY_SQL = f"""WITH {MERGED_SERIES_CTE}, {LOAD_CTE},
m AS (SELECT station_ref_id, count(*) AS rows FROM merged GROUP BY 1),
p AS (SELECT station_ref_id, count(*) AS pooled_rows FROM complete GROUP BY 1),
j AS (
  SELECT coalesce(m.station_ref_id, p.station_ref_id) AS station_ref_id,
    coalesce(rows, 0) AS rows, coalesce(pooled_rows, 0) AS pooled_rows
  FROM m FULL OUTER JOIN p ON m.station_ref_id = p.station_ref_id
)
SELECT station_ref_id, rows, pooled_rows, rows >= 672 AS can_forecast, rows >= 1344 AS stl_ready,
  rows >= 1345 AS can_train, pooled_rows >= 576 AS can_pool
FROM j"""
