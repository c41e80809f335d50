"""Per-station cleaning: imputation, quantile clipping, infinities, sigma clipping.

Statistics are aggregated per station, with partial results combined before
the shuffle, and stored with one row per station. Their size is then known when
Spark picks the join that brings them back to the series.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.config import (
    INFINITE_HIGH, INFINITE_LOW, KEY, SIGMA_CLIP, WINSOR_HIGH, WINSOR_LOW,
)
from loadcast.functions.numeric import clip_between, finite_or_null
from loadcast.runtime import cut_lineage


def join_station_stats(df: DataFrame, stats: DataFrame, key: str = KEY) -> DataFrame:
    return df.join(cut_lineage(stats), key, "left")


def nullify_non_finite(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.withColumns({c: finite_or_null(c) for c in cols})


def impute_median(df: DataFrame, cols: Iterable[str], key: str = KEY) -> DataFrame:
    """NULL becomes the station's median of the column, or 0 when it has none."""
    cols = list(cols)
    stats = df.groupBy(key).agg(*[F.median(c).alias(f"_med_{c}") for c in cols])
    out = join_station_stats(df, stats, key)
    return out.withColumns({
        c: F.coalesce(F.col(c), F.col(f"_med_{c}"), F.lit(0.0)) for c in cols
    }).drop(*[f"_med_{c}" for c in cols])


def winsorize(df: DataFrame, cols: Iterable[str], key: str = KEY, low: float = WINSOR_LOW,
              high: float = WINSOR_HIGH, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Clip to the station's low/high quantiles when its sample std is above 0.

    ``exact`` uses interpolated quantiles; otherwise ``percentile_approx``
    bounds whose per-station state stays fixed in size however hot a station is.
    """
    cols = list(cols)
    aggs = []
    for c in cols:
        q = (F.percentile(c, [low, high]) if exact
             else F.percentile_approx(c, [low, high], accuracy))
        aggs += [q.alias(f"_q_{c}"), F.stddev_samp(c).alias(f"_sd_{c}")]
    out = join_station_stats(df, df.groupBy(key).agg(*aggs), key)
    return out.withColumns({
        c: F.when(F.col(f"_sd_{c}") > 0,
                  clip_between(c, F.col(f"_q_{c}")[0], F.col(f"_q_{c}")[1])).otherwise(F.col(c))
        for c in cols
    }).drop(*[f"_{p}_{c}" for c in cols for p in ("q", "sd")])


def quantile_bounds_approx(df: DataFrame, cols: Iterable[str], key: str = KEY,
                           low: float = WINSOR_LOW, high: float = WINSOR_HIGH,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate low/high quantile bounds per station and feature (long form).

    ``percentile_approx`` keeps a fixed-size sketch per group and merges
    partial sketches, so a hot station costs no more memory than any other.
    """
    parts = []
    for c in cols:
        v = finite_or_null(c)
        parts.append(df.groupBy(key).agg(
            F.lit(c).alias("feature"), F.count(v).alias("n"),
            F.percentile_approx(v, [low, high], accuracy).alias("_b")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where("n > 0").select(key, "feature", "n", F.col("_b")[0].alias("lo"),
                                     F.col("_b")[1].alias("hi"))


def replace_infinite(df: DataFrame, cols: Iterable[str], key: str = KEY,
                     low: float = INFINITE_LOW, high: float = INFINITE_HIGH) -> DataFrame:
    """+inf becomes the high and -inf the low quantile of the station's finite
    values (NULL without any); NaN becomes NULL."""
    cols = list(cols)
    stats = df.groupBy(key).agg(*[
        F.percentile(finite_or_null(c), [low, high]).alias(f"_q_{c}") for c in cols])
    out = join_station_stats(df, stats, key)
    inf = F.lit(float("inf"))
    return out.withColumns({
        c: F.when(F.col(c) == inf, F.col(f"_q_{c}")[1])
        .when(F.col(c) == -inf, F.col(f"_q_{c}")[0])
        .when(F.isnan(c), F.lit(None).cast("double"))
        .otherwise(F.col(c))
        for c in cols
    }).drop(*[f"_q_{c}" for c in cols])


def sigma_clip(df: DataFrame, col: str, key: str = KEY, n_sigma: float = SIGMA_CLIP) -> DataFrame:
    """Clip to mean +/- n sample standard deviations when the std is above 0."""
    stats = df.groupBy(key).agg(F.avg(col).alias("_m"), F.stddev_samp(col).alias("_s"))
    out = join_station_stats(df, stats, key)
    lo = F.col("_m") - n_sigma * F.col("_s")
    hi = F.col("_m") + n_sigma * F.col("_s")
    return out.withColumn(col, F.when(F.col("_s") > 0, clip_between(col, lo, hi))
                          .otherwise(F.col(col))).drop("_m", "_s")
