"""Row-offset window features of station series: lags, trailing frames, quantiles.

Offsets and frames count rows, not elapsed time. Every builder returns a
``WindowColumns`` bundle; bundles add up so that all features of one pass
share one shuffle, one sort and one Window operator.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from loadcast.config import (
    BLOCK_ROWS, HOLIDAY_PROXIMITY, KEY, PREFIX, QUANTILE_FRAME, RATIO_EPS, ROLLING_SIZES,
    SHORT_LAGS, TEMP_DIFFS, WEEKLY_LAGS,
)
from loadcast.operators import series
from loadcast.operators.series import block_window, trailing

# Trailing frames held at once.
FRAMES_TOGETHER = 4096


@dataclass
class WindowColumns:
    """Window expressions plus how far they look back and ahead, in rows."""

    columns: dict[str, Column] = field(default_factory=dict)
    before: int = 0
    after: int = 0

    def __add__(self, other: "WindowColumns") -> "WindowColumns":
        return WindowColumns({**self.columns, **other.columns},
                             max(self.before, other.before), max(self.after, other.after))


def prefix_of(col: str) -> str:
    return PREFIX.get(col, col)


def lag_columns(cols: Iterable[str], lags: Iterable[int] = SHORT_LAGS, key: str = KEY,
                name: str = "{p}_lag{n}") -> WindowColumns:
    w = block_window(key)
    cols, lags = list(cols), list(lags)
    out = {name.format(p=prefix_of(c), n=n): F.lag(c, n).over(w) for c in cols for n in lags}
    return WindowColumns(out, max(lags))


def previous_value_columns(cols: Iterable[str], key: str = KEY) -> WindowColumns:
    """``prev_<prefix>``: the value one row earlier, under a name the decoder keeps."""
    w = block_window(key)
    return WindowColumns({f"prev_{prefix_of(c)}": F.lag(c, 1).over(w) for c in cols}, 1)


def weekly_lag_columns(cols: Iterable[str], key: str = KEY) -> WindowColumns:
    w = block_window(key)
    out = {f"{prefix_of(c)}_{name}": F.lag(c, n).over(w) for c in cols for name, n in WEEKLY_LAGS}
    return WindowColumns(out, max(n for _, n in WEEKLY_LAGS))


def rolling_columns(cols: Iterable[str], sizes: Iterable[int] = ROLLING_SIZES, key: str = KEY,
                    with_std: bool = True) -> WindowColumns:
    """``{p}_ma{n}`` mean and ``{p}_std{n}`` sample std over the trailing n rows."""
    cols, sizes = list(cols), list(sizes)
    out = {}
    for c in cols:
        p = prefix_of(c)
        for n in sizes:
            out[f"{p}_ma{n}"] = F.avg(c).over(trailing(key, n))
        if with_std:
            for n in sizes:
                out[f"{p}_std{n}"] = F.stddev_samp(c).over(trailing(key, n))
    return WindowColumns(out, max(sizes) - 1)


def quantile_columns(cols: Iterable[str], frame: int = QUANTILE_FRAME, key: str = KEY,
                     quantiles=((0.1, "q10"), (0.9, "q90"))) -> WindowColumns:
    """Exact linearly interpolated quantiles over the trailing ``frame`` rows."""
    out = {}
    for c in cols:
        for q, tag in quantiles:
            out[f"{prefix_of(c)}_{tag}_{frame}"] = F.percentile(c, q).over(trailing(key, frame))
    return WindowColumns(out, frame - 1)


def quantile_norm(df: DataFrame, cols: Iterable[str], frame: int = QUANTILE_FRAME) -> DataFrame:
    """``{p}_norm_{frame} = value / ({p}_q90_{frame} + 1e-6)``, not clipped."""
    return df.withColumns({
        f"{prefix_of(c)}_norm_{frame}":
            F.try_divide(F.col(c), F.col(f"{prefix_of(c)}_q90_{frame}") + F.lit(RATIO_EPS))
        for c in cols
    })


def temp_diff_columns(diffs: Iterable[int] = TEMP_DIFFS, key: str = KEY) -> WindowColumns:
    w = block_window(key)
    diffs = list(diffs)
    return WindowColumns({f"temp_diff{n}": F.col("temp") - F.lag("temp", n).over(w) for n in diffs},
                         max(diffs))


def holiday_proximity_columns(key: str = KEY, offsets=HOLIDAY_PROXIMITY) -> WindowColumns:
    """Holiday flag of the row n later (before) and n earlier (after); 0 off the edge."""
    w = block_window(key)
    out = {}
    for n in offsets:
        out[f"before_holiday_{n}"] = F.lead("is_holiday", n, 0).over(w).cast("int")
    for n in offsets:
        out[f"after_holiday_{n}"] = F.lag("is_holiday", n, 0).over(w).cast("int")
    return WindowColumns(out, max(offsets), max(offsets))


def _statistics(values: np.ndarray, size: int, wanted: dict[str, str | float]) -> dict[str, np.ndarray]:
    """Mean, sample deviation (``mean``, ``std``) or interpolated quantile of each value and the ``size - 1`` before it, without NaN."""
    frames = sliding_window_view(np.concatenate([np.full(size - 1, np.nan), values]), size)
    out = {name: np.full(len(values), np.nan) for name in wanted}
    for at in range(0, len(values), FRAMES_TOGETHER):
        part = slice(at, at + FRAMES_TOGETHER)
        frame = frames[part]
        there = ~np.isnan(frame)
        n = there.sum(axis=1)
        mean = np.divide(np.where(there, frame, 0).sum(axis=1), n, out=np.full(len(n), np.nan), where=n > 0)
        ordered = np.sort(frame, axis=1) if any(isinstance(w, float) for w in wanted.values()) else None
        for name, what in wanted.items():
            if what == "mean":
                out[name][part] = mean
            elif what == "std":
                squares = (np.where(there, frame - mean[:, None], 0) ** 2).sum(axis=1)
                out[name][part] = np.sqrt(np.divide(squares, n - 1, out=np.full(len(n), np.nan), where=n > 1))
            else:
                # NaN sorts last, so the values there are the first ``n``.
                place = np.maximum(n - 1, 0) * what
                low, row = np.floor(place).astype(int), np.arange(len(n))
                high = np.ceil(place).astype(int)
                out[name][part] = ordered[row, low] * (1 - (place - low)) + ordered[row, high] * (place - low)
    return out


def trailing_statistics(blocked: DataFrame, frames: dict[tuple[str, int], dict[str, str | float]], key: str = KEY) -> DataFrame:
    """Add statistics of trailing frames to rows in blocks: ``{(column, rows): {name: "mean", "std" or a quantile}}``.

    The columns must be finite or NULL. Spark visits every row of every frame anew for
    each aggregate; here a block's frames are arrays, and its other columns pass through.
    """
    names = [name for wanted in frames.values() for name in wanted]

    def added(block: pa.Table) -> pa.Table:
        block = block.sort_by(series.RN)
        for (column, size), wanted in frames.items():
            values = block[column].to_numpy().astype(float)
            for name, found in _statistics(values, size, wanted).items():
                block = block.append_column(name, pa.array(found, from_pandas=True))
        return block

    schema = StructType([*blocked.schema.fields, *[StructField(name, DoubleType()) for name in names]])
    return blocked.groupBy(key, series.BLOCK).applyInArrow(added, schema)


def apply_windows(rows: DataFrame, wc: WindowColumns, key: str = KEY,
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Evaluate a bundle on numbered rows (with ``rn``)."""
    return series.windowed(rows, wc.columns, key, wc.before, wc.after, block_rows)
