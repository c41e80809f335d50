"""Per-station feature and cleaning jobs over the merged series.

Every job reads the meter and device feeds (plus weather or holidays where
named), merges them, and returns one row per merged reading unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.config import KEY, TARGETS, TS
from loadcast.functions.calendar import cyclical_time as cyclical_columns
from loadcast.functions.numeric import clip_non_negative, unit_ratio
from loadcast.operators import calendar, cleaning, quality, scaling, series, weather
from loadcast.operators import windows as win
from loadcast.plans.merged import MERGED_SERIES_CTE, merged_series
from loadcast.runtime import cut_lineage
from loadcast.sources import tables

Y, U = TARGETS


def clean_series(spark: SparkSession, folder: str) -> DataFrame:
    """Merged series with NaN and infinite targets as NULL."""
    return cleaning.nullify_non_finite(merged_series(spark, folder), TARGETS)


def numbered_clean(spark: SparkSession, folder: str):
    return series.number_rows(clean_series(spark, folder))


# ---------------------------------------------------------------- calendar

def holiday_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Mark each merged reading whose wall-clock date is a public holiday."""
    df = calendar.with_holiday_flag(merged_series(spark, folder), tables.holiday_dates(spark, folder))
    return df.select(KEY, TS, "is_holiday")


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar parts and peak, holiday, workday and month-edge flags."""
    df = calendar.with_calendar_features(merged_series(spark, folder), tables.holiday_dates(spark, folder))
    return df.select(KEY, TS, "hour", "minute", "weekday", "month", "day", "is_peak",
                     "is_holiday", "is_work", "is_month_begin", "is_month_end")


def cyclical_time(spark: SparkSession, folder: str, with_minutes: bool = True) -> DataFrame:
    """Sine/cosine of time of day (with minutes by default) and of weekday."""
    return merged_series(spark, folder).select(KEY, TS, *[
        c.alias(n) for n, c in cyclical_columns(TS, with_minutes).items()])


def holiday_proximity(spark: SparkSession, folder: str, unit: str = "rows") -> DataFrame:
    """Flags for readings 1-3 rows (or days) before or after a holiday."""
    hol = tables.holiday_dates(spark, folder)
    df = calendar.with_holiday_flag(merged_series(spark, folder), hol)
    names = [f"{s}_holiday_{n}" for s in ("before", "after") for n in (1, 2, 3)]
    if unit == "rows":
        out = win.apply_windows(series.number_rows(df).rows, win.holiday_proximity_columns())
    elif unit == "days":
        out = calendar.with_holiday_proximity_days(df, hol)
    else:
        raise ValueError("unit must be 'rows' or 'days'")
    return out.select(KEY, TS, *names)


# ----------------------------------------------------------------- weather

def weather_series_frame(spark: SparkSession, folder: str) -> DataFrame:
    return weather.with_weather(merged_series(spark, folder), tables.station_weather(spark, folder))


def weather_series(spark: SparkSession, folder: str) -> DataFrame:
    """Merged series with each station's weather, defaulted for unfed stations."""
    return weather_series_frame(spark, folder).select(
        KEY, TS, Y, U, "temp", "humidity", "windSpeed", "code")


def weather_derived(spark: SparkSession, folder: str) -> DataFrame:
    """Dew point, felt temperature, squared temperature, 1- and 24-row changes."""
    df = weather.with_weather_derived(weather_series_frame(spark, folder))
    out = win.apply_windows(series.number_rows(df).rows, win.temp_diff_columns())
    return out.select(KEY, TS, "dew_point", "feels_like", "temp_squared", "temp_diff1", "temp_diff24")


def one_hot_code(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot weather code over the fleet's levels in text order.

    The ordered level list is stored beside the result for later scoring.
    """
    df = weather_series_frame(spark, folder)
    levels = cut_lineage(weather.code_levels(df), "code_levels")
    return weather.with_code_onehot(df, levels).select(KEY, TS, "code", "code_onehot")


# ------------------------------------------------------------ load features

def power_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Share of non-controllable load in total load, clipped to [0, 1]."""
    return clean_series(spark, folder).select(KEY, TS, unit_ratio(U, Y).alias("ratio"))


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Short lags of both targets and the previous values kept by the decoder."""
    wc = win.lag_columns(TARGETS) + win.previous_value_columns(TARGETS)
    out = win.apply_windows(numbered_clean(spark, folder).rows, wc)
    return out.select(KEY, TS, *wc.columns)


def weekly_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Same-slot values one and two weeks (672 and 1344 rows) earlier."""
    wc = win.weekly_lag_columns(TARGETS)
    out = win.apply_windows(numbered_clean(spark, folder).rows, wc)
    return out.select(KEY, TS, "power_lag7d", "power_lag14d", "not_use_power_lag7d",
                      "not_use_power_lag14d")


def rolling_mean_std(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing means and sample standard deviations over 4 to 96 rows."""
    wc = win.rolling_columns(TARGETS)
    out = win.apply_windows(numbered_clean(spark, folder).rows, wc)
    return out.select(KEY, TS, *wc.columns)


def rolling_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 48-row 10th/90th percentiles and value relative to the 90th."""
    wc = win.quantile_columns(TARGETS)
    out = win.quantile_norm(win.apply_windows(numbered_clean(spark, folder).rows, wc), TARGETS)
    return out.select(KEY, TS, "power_q10_48", "power_q90_48", "power_norm_48",
                      "not_use_power_q10_48", "not_use_power_q90_48", "not_use_power_norm_48")


def load_vs_yesterday(spark: SparkSession, folder: str) -> DataFrame:
    """Non-controllable load beside the same slot yesterday and the trailing
    day's mean, spread and 90th percentile."""
    df = clean_series(spark, folder).withColumn("load", clip_non_negative(U))
    wc = (win.lag_columns(["load"], [96]) + win.rolling_columns(["load"], [96])
          + win.quantile_columns(["load"], 96, quantiles=((0.9, "q90"),)))
    out = win.apply_windows(series.number_rows(df).rows, wc)
    return out.select(KEY, TS, "load", "load_lag96", "load_ma96", "load_std96", "load_q90_96")


# ---------------------------------------------------------------- cleaning

def forward_backward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Fill target gaps with the last earlier value, leading gaps with the first."""
    out = series.forward_fill(numbered_clean(spark, folder).rows, list(TARGETS), backfill=True)
    return out.select(KEY, TS, Y, U)


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Missing target values become the station's median (0 without values)."""
    return cleaning.impute_median(clean_series(spark, folder), TARGETS).select(KEY, TS, Y, U)


def winsorize_series(spark: SparkSession, folder: str) -> DataFrame:
    """Clip targets to the station's 0.1 and 99.9 percentiles."""
    return cleaning.winsorize(clean_series(spark, folder), TARGETS).select(KEY, TS, Y, U)


def replace_infinite(spark: SparkSession, folder: str) -> DataFrame:
    """Infinite targets become the station's 1st/99th percentile of finite values."""
    return cleaning.replace_infinite(merged_series(spark, folder), TARGETS).select(KEY, TS, Y, U)


def quantile_bounds_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 0.1 and 99.9 percentile bounds per station and target."""
    return cleaning.quantile_bounds_approx(merged_series(spark, folder), TARGETS)


def fit_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Per-station mean and population std of both targets."""
    return scaling.fit_scaler(clean_series(spark, folder)).select(KEY, "feature", "n", "mean", "scale")


def scaler_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise both targets and map them back to original units."""
    df = clean_series(spark, folder)
    z = scaling.invert(scaling.standardise(df, scaling.fit_scaler(df)))
    return z.select(KEY, TS, "power_z", "not_use_power_z", "power_back", "not_use_power_back")


# ----------------------------------------------------------------- quality

def reading_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: copies, re-sent slots with other values, and late rows."""
    return quality.reading_conflicts(tables.meter_readings(spark, folder))


def spacing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, how many consecutive readings are how many seconds apart."""
    return quality.spacing_report(tables.meter_readings(spark, folder))


def first_station(spark: SparkSession, folder: str) -> DataFrame:
    """Default station when none is named: the smallest id in text order."""
    return quality.first_station(tables.meter_readings(spark, folder))


def station_info(spark: SparkSession, folder: str) -> DataFrame:
    """Merged rows and seven-day training windows per station."""
    return quality.station_info(merged_series(spark, folder))


# ======================================================== oracle SQL (DuckDB)

CLEAN_CTE = MERGED_SERIES_CTE + """, clean AS (
  SELECT ts, station_ref_id,
         CASE WHEN isfinite(total_active_power) THEN total_active_power END AS total_active_power,
         CASE WHEN isfinite(not_use_power) THEN not_use_power END AS not_use_power
  FROM merged
), hol AS (
  SELECT DISTINCT holiday_date FROM holiday_dates WHERE holiday_date IS NOT NULL
), flagged AS (
  SELECT m.*, CAST(h.holiday_date IS NOT NULL AS INT) AS is_holiday
  FROM merged m LEFT JOIN hol h ON CAST(m.ts AS DATE) = h.holiday_date
)"""

HOLIDAY_FLAGS_SQL = f"WITH {CLEAN_CTE} SELECT station_ref_id, ts, is_holiday FROM flagged"

CALENDAR_FEATURES_SQL = f"""WITH {CLEAN_CTE}
SELECT station_ref_id, ts, CAST(hour(ts) AS INT) AS hour, CAST(minute(ts) AS INT) AS minute,
       CAST(isodow(ts) - 1 AS INT) AS weekday, CAST(month(ts) AS INT) AS month,
       CAST(day(ts) AS INT) AS day,
       CAST(hour(ts) * 60 + minute(ts) BETWEEN 510 AND 1050 AS INT) AS is_peak,
       is_holiday,
       CAST(isodow(ts) <= 5 AND is_holiday = 0 AS INT) AS is_work,
       CAST(day(ts) <= 3 AS INT) AS is_month_begin,
       CAST(CAST(ts AS DATE) = last_day(ts) AS INT) AS is_month_end
FROM flagged"""

CYCLICAL_TIME_SQL = f"""WITH {CLEAN_CTE}
SELECT station_ref_id, ts,
       sin(2 * pi() * (hour(ts) + minute(ts) / 60) / 24) AS sin_hour,
       cos(2 * pi() * (hour(ts) + minute(ts) / 60) / 24) AS cos_hour,
       sin(2 * pi() * (isodow(ts) - 1) / 7) AS sin_wday,
       cos(2 * pi() * (isodow(ts) - 1) / 7) AS cos_wday
FROM merged"""

HOLIDAY_PROXIMITY_SQL = f"""WITH {CLEAN_CTE}
SELECT station_ref_id, ts,
  CAST(lead(is_holiday, 1, 0) OVER w AS INT) AS before_holiday_1,
  CAST(lead(is_holiday, 2, 0) OVER w AS INT) AS before_holiday_2,
  CAST(lead(is_holiday, 3, 0) OVER w AS INT) AS before_holiday_3,
  CAST(lag(is_holiday, 1, 0) OVER w AS INT) AS after_holiday_1,
  CAST(lag(is_holiday, 2, 0) OVER w AS INT) AS after_holiday_2,
  CAST(lag(is_holiday, 3, 0) OVER w AS INT) AS after_holiday_3
FROM flagged WINDOW w AS (PARTITION BY station_ref_id ORDER BY ts)"""

WEATHER_CTE = CLEAN_CTE + """, wx AS (
  SELECT DISTINCT station_ref_id, ts, temp, humidity, windSpeed, code FROM station_weather
), fed AS (
  SELECT DISTINCT station_ref_id FROM station_weather
), weathered AS (
  SELECT m.station_ref_id, m.ts, m.total_active_power, m.not_use_power,
         CASE WHEN f.station_ref_id IS NULL THEN 25.0 ELSE w.temp END AS temp,
         CASE WHEN f.station_ref_id IS NULL THEN 60.0 ELSE w.humidity END AS humidity,
         CASE WHEN f.station_ref_id IS NULL THEN 5.0 ELSE w.windSpeed END AS windSpeed,
         CAST(coalesce(w.code, 999) AS INT) AS code
  FROM merged m LEFT JOIN wx w USING (station_ref_id, ts) LEFT JOIN fed f USING (station_ref_id)
)"""

WEATHER_SERIES_SQL = f"WITH {WEATHER_CTE} SELECT * FROM weathered"

WEATHER_DERIVED_SQL = f"""WITH {WEATHER_CTE}
SELECT station_ref_id, ts, temp - (100 - humidity) / 5 AS dew_point,
       temp + 0.33 * humidity - 4 AS feels_like, temp * temp AS temp_squared,
       temp - lag(temp, 1) OVER w AS temp_diff1, temp - lag(temp, 24) OVER w AS temp_diff24
FROM weathered WINDOW w AS (PARTITION BY station_ref_id ORDER BY ts)"""

ONE_HOT_CODE_SQL = f"""WITH {WEATHER_CTE}, levels AS (
  SELECT list_sort(list(DISTINCT CAST(code AS VARCHAR))) AS lv FROM weathered
)
SELECT station_ref_id, ts, code,
       list_transform(lv, lambda l: CAST(l = CAST(code AS VARCHAR) AS INT)) AS code_onehot
FROM weathered, levels"""

POWER_RATIO_SQL = f"""WITH {CLEAN_CTE}
SELECT station_ref_id, ts,
  CASE WHEN total_active_power IS NULL OR not_use_power IS NULL
            OR total_active_power + 0.000001 = 0 THEN NULL
       ELSE least(greatest(not_use_power / (total_active_power + 0.000001), 0.0), 1.0) END AS ratio
FROM clean"""


def _lag_sql() -> str:
    cols = []
    for src, p in (("total_active_power", "power"), ("not_use_power", "not_use_power")):
        cols += [f"lag({src}, {n}) OVER w AS {p}_lag{n}" for n in (1, 2, 4, 8, 12, 24, 48, 96)]
    cols += ["lag(total_active_power, 1) OVER w AS prev_power",
             "lag(not_use_power, 1) OVER w AS prev_not_use_power"]
    return (f"WITH {CLEAN_CTE} SELECT station_ref_id, ts, " + ", ".join(cols)
            + " FROM clean WINDOW w AS (PARTITION BY station_ref_id ORDER BY ts)")


LAG_FEATURES_SQL = _lag_sql()

WEEKLY_LAGS_SQL = f"""WITH {CLEAN_CTE}
SELECT station_ref_id, ts,
  lag(total_active_power, 672) OVER w AS power_lag7d, lag(total_active_power, 1344) OVER w AS power_lag14d,
  lag(not_use_power, 672) OVER w AS not_use_power_lag7d, lag(not_use_power, 1344) OVER w AS not_use_power_lag14d
FROM clean WINDOW w AS (PARTITION BY station_ref_id ORDER BY ts)"""


def _rolling_sql() -> str:
    cols = []
    for src, p in (("total_active_power", "power"), ("not_use_power", "not_use_power")):
        for fn, tag in (("avg", "ma"), ("stddev_samp", "std")):
            for n in (4, 8, 12, 24, 48, 96):
                cols.append(f"{fn}({src}) OVER (PARTITION BY station_ref_id ORDER BY ts "
                            f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS {p}_{tag}{n}")
    return f"WITH {CLEAN_CTE} SELECT station_ref_id, ts, " + ", ".join(cols) + " FROM clean"


ROLLING_MEAN_STD_SQL = _rolling_sql()

ROLLING_QUANTILES_SQL = f"""WITH {CLEAN_CTE}, q AS (
  SELECT station_ref_id, ts, total_active_power, not_use_power,
    quantile_cont(total_active_power, 0.1) OVER f AS power_q10_48,
    quantile_cont(total_active_power, 0.9) OVER f AS power_q90_48,
    quantile_cont(not_use_power, 0.1) OVER f AS not_use_power_q10_48,
    quantile_cont(not_use_power, 0.9) OVER f AS not_use_power_q90_48
  FROM clean WINDOW f AS (PARTITION BY station_ref_id ORDER BY ts ROWS BETWEEN 47 PRECEDING AND CURRENT ROW)
)
SELECT station_ref_id, ts, power_q10_48, power_q90_48,
  CASE WHEN power_q90_48 + 0.000001 <> 0 THEN total_active_power / (power_q90_48 + 0.000001) END AS power_norm_48,
  not_use_power_q10_48, not_use_power_q90_48,
  CASE WHEN not_use_power_q90_48 + 0.000001 <> 0 THEN not_use_power / (not_use_power_q90_48 + 0.000001) END AS not_use_power_norm_48
FROM q"""

LOAD_VS_YESTERDAY_SQL = f"""WITH {CLEAN_CTE}, l AS (
  SELECT station_ref_id, ts, CASE WHEN not_use_power < 0 THEN 0.0 ELSE not_use_power END AS load FROM clean
)
SELECT station_ref_id, ts, load, lag(load, 96) OVER w AS load_lag96,
  avg(load) OVER f AS load_ma96, stddev_samp(load) OVER f AS load_std96,
  quantile_cont(load, 0.9) OVER f AS load_q90_96
FROM l WINDOW w AS (PARTITION BY station_ref_id ORDER BY ts),
  f AS (PARTITION BY station_ref_id ORDER BY ts ROWS BETWEEN 95 PRECEDING AND CURRENT ROW)"""

FORWARD_BACKWARD_FILL_SQL = f"""WITH {CLEAN_CTE}
SELECT station_ref_id, ts,
  coalesce(total_active_power, last_value(total_active_power IGNORE NULLS) OVER u,
           first_value(total_active_power IGNORE NULLS) OVER a) AS total_active_power,
  coalesce(not_use_power, last_value(not_use_power IGNORE NULLS) OVER u,
           first_value(not_use_power IGNORE NULLS) OVER a) AS not_use_power
FROM clean WINDOW
  u AS (PARTITION BY station_ref_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
  a AS (PARTITION BY station_ref_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""

IMPUTE_MEDIAN_SQL = f"""WITH {CLEAN_CTE}
SELECT station_ref_id, ts,
  coalesce(total_active_power, median(total_active_power) OVER s, 0.0) AS total_active_power,
  coalesce(not_use_power, median(not_use_power) OVER s, 0.0) AS not_use_power
FROM clean WINDOW s AS (PARTITION BY station_ref_id)"""

WINSORIZE_SERIES_SQL = f"""WITH {CLEAN_CTE}, b AS (
  SELECT station_ref_id,
    quantile_cont(total_active_power, 0.001) AS ylo, quantile_cont(total_active_power, 0.999) AS yhi,
    stddev_samp(total_active_power) AS ysd,
    quantile_cont(not_use_power, 0.001) AS ulo, quantile_cont(not_use_power, 0.999) AS uhi,
    stddev_samp(not_use_power) AS usd
  FROM clean GROUP BY station_ref_id
)
SELECT c.station_ref_id, c.ts,
  CASE WHEN ysd > 0 THEN (CASE WHEN total_active_power < ylo THEN ylo WHEN total_active_power > yhi THEN yhi
       ELSE total_active_power END) ELSE total_active_power END AS total_active_power,
  CASE WHEN usd > 0 THEN (CASE WHEN not_use_power < ulo THEN ulo WHEN not_use_power > uhi THEN uhi
       ELSE not_use_power END) ELSE not_use_power END AS not_use_power
FROM clean c JOIN b USING (station_ref_id)"""

REPLACE_INFINITE_SQL = f"""WITH {CLEAN_CTE}, b AS (
  SELECT station_ref_id,
    quantile_cont(CASE WHEN isfinite(total_active_power) THEN total_active_power END, 0.01) AS ylo,
    quantile_cont(CASE WHEN isfinite(total_active_power) THEN total_active_power END, 0.99) AS yhi,
    quantile_cont(CASE WHEN isfinite(not_use_power) THEN not_use_power END, 0.01) AS ulo,
    quantile_cont(CASE WHEN isfinite(not_use_power) THEN not_use_power END, 0.99) AS uhi
  FROM merged GROUP BY station_ref_id
)
SELECT m.station_ref_id, m.ts,
  CASE WHEN total_active_power = 'inf'::DOUBLE THEN yhi WHEN total_active_power = '-inf'::DOUBLE THEN ylo
       WHEN isnan(total_active_power) THEN NULL ELSE total_active_power END AS total_active_power,
  CASE WHEN not_use_power = 'inf'::DOUBLE THEN uhi WHEN not_use_power = '-inf'::DOUBLE THEN ulo
       WHEN isnan(not_use_power) THEN NULL ELSE not_use_power END AS not_use_power
FROM merged m JOIN b USING (station_ref_id)"""

FIT_SCALER_SQL = f"""WITH {CLEAN_CTE}, long AS (
  SELECT station_ref_id, 'total_active_power' AS feature, total_active_power AS v FROM clean
  UNION ALL SELECT station_ref_id, 'not_use_power', not_use_power FROM clean
), s AS (
  SELECT station_ref_id, feature, count(v) AS n, avg(v) AS mean, stddev_pop(v) AS sd
  FROM long GROUP BY station_ref_id, feature
)
SELECT station_ref_id, feature, n, mean, CASE WHEN sd = 0 THEN 1.0 ELSE sd END AS scale
FROM s WHERE n > 0"""

SCALER_ROUND_TRIP_SQL = f"""WITH {CLEAN_CTE}, s AS (
  SELECT station_ref_id, avg(total_active_power) AS ym,
    CASE WHEN stddev_pop(total_active_power) = 0 THEN 1.0 ELSE stddev_pop(total_active_power) END AS ys,
    avg(not_use_power) AS um,
    CASE WHEN stddev_pop(not_use_power) = 0 THEN 1.0 ELSE stddev_pop(not_use_power) END AS us
  FROM clean GROUP BY station_ref_id
), z AS (
  SELECT c.station_ref_id, c.ts, (total_active_power - ym) / ys AS power_z,
         (not_use_power - um) / us AS not_use_power_z, ym, ys, um, us
  FROM clean c JOIN s USING (station_ref_id)
)
SELECT station_ref_id, ts, power_z, not_use_power_z, power_z * ys + ym AS power_back,
       not_use_power_z * us + um AS not_use_power_back FROM z"""

READING_CONFLICTS_SQL = """WITH d AS (
  SELECT station_ref_id, count(*) AS distinct_rows
  FROM (SELECT DISTINCT ts, station_ref_id, total_active_power, meter_sn, ingested_at FROM meter_readings)
  GROUP BY station_ref_id
), slot AS (
  SELECT station_ref_id, ts,
         count(DISTINCT total_active_power) + max(CAST(total_active_power IS NULL AS INT)) AS n_values
  FROM meter_readings GROUP BY station_ref_id, ts
), c AS (
  SELECT station_ref_id, count(*) AS slots, count(*) FILTER (WHERE n_values >= 2) AS conflicting_slots
  FROM slot GROUP BY station_ref_id
), r AS (
  SELECT station_ref_id, count(*) AS rows,
         count(*) FILTER (WHERE ingested_at > ts + INTERVAL 1 HOUR) AS late_rows
  FROM meter_readings GROUP BY station_ref_id
)
SELECT station_ref_id, rows, slots, rows - distinct_rows AS exact_copies, conflicting_slots, late_rows
FROM r JOIN d USING (station_ref_id) JOIN c USING (station_ref_id)"""

SPACING_REPORT_SQL = """WITH s AS (SELECT DISTINCT station_ref_id, ts FROM meter_readings), g AS (
  SELECT station_ref_id, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY station_ref_id ORDER BY ts)))
         // 1000000 AS gap_seconds FROM s
)
SELECT station_ref_id, gap_seconds, count(*) AS pairs FROM g WHERE gap_seconds IS NOT NULL
GROUP BY station_ref_id, gap_seconds"""

FIRST_STATION_SQL = """SELECT station_ref_id, count(*) AS readings FROM meter_readings
WHERE station_ref_id = (SELECT min(station_ref_id) FROM meter_readings) GROUP BY station_ref_id"""

STATION_INFO_SQL = f"""WITH {MERGED_SERIES_CTE}
SELECT station_ref_id, count(*) AS data_points, greatest(count(*) - 1343, 0) AS training_samples
FROM merged GROUP BY station_ref_id"""


def selection_sample(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Seeded per-station sample of merged rows for feature ranking."""
    from loadcast.operators.sampling import selection_sample as draw

    return draw(merged_series(spark, folder), seed=seed)


def stl_decompose(spark: SparkSession, folder: str) -> DataFrame:
    """Robust weekly STL components of both gap-filled targets per station."""
    from loadcast.operators.stl import stl_per_station

    return stl_per_station(forward_backward_fill(spark, folder))
