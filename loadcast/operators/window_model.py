"""A linear forecaster of load windows whose fit adds up over blocks of rows.

A window has ``past`` rows of context and ``future`` rows to forecast, both whole
days long. A forecast point sees the context's values at its time of day, one for
each past day, the levels of the last day, of the whole context and of its last
row, and the calendar of its own time; every horizon day has weights of its own.

Fitting keeps nothing but sums: for each horizon day the products of all inputs
and the target, and the errors made so far. Every block of a station's rows adds
its windows' sums, and Spark adds up the blocks, so a long history spreads over
many tasks and the result does not depend on how rows are dealt. The first epoch
solves for least squares; later ones weigh each point by the inverse of its error,
which leads to the least absolute error. Dropping inputs at random while training
comes to a penalty in proportion to their squares, so ``drop_rate`` is solved for
exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.config import DEFAULT_SETTINGS, FUTURE_STEPS, KEY, MAPE_FLOOR, PAST_STEPS, STEPS_PER_DAY, TARGETS, TS
from loadcast.functions.calendar import cyclical_time
from loadcast.functions.numeric import clip_non_negative, finite_or_null
from loadcast.operators import calendar, series
from loadcast.runtime import cut_lineage

CALENDAR_INPUTS = ["is_work", "is_holiday", "sin_hour", "cos_hour", "sin_wday", "cos_wday"]
LEVEL_INPUTS = ["last_day_mean", "context_mean", "last_value"]
# Rows whose windows start in one task's turn, and windows held at once.
BLOCK_ROWS = 8192
TOGETHER = 128
# Blocks that a task works through, on average.
TASK_BLOCKS = 16
# A product with ones adds up rows in half the time of numpy's sum.
SLOTS = np.ones(STEPS_PER_DAY)
# Errors, in standard deviations, below which a point's weight grows no further.
NEAREST = 0.1
# Sums beside the products: absolute error and points of the fitted windows, the same of
# the validated ones, and relative error and points of those with actuals above the floor.
ERRORS = ["fit_error", "fit_points", "held_error", "held_points", "ape", "ape_points"]
DROP_RATE = DEFAULT_SETTINGS["drop_rate"]


@dataclass(frozen=True)
class Shape:
    """Rows of context and rows to forecast, in whole days, and the lowest value that a load can have."""

    past: int = PAST_STEPS
    future: int = FUTURE_STEPS
    lowest: float = 0.0

    @property
    def days(self) -> int:
        return self.future // STEPS_PER_DAY

    @property
    def inputs(self) -> list[str]:
        """Names of a forecast point's inputs, in order."""
        lags = [f"same_time_{d}d" for d in range(self.past // STEPS_PER_DAY, 0, -1)]
        return ["bias", *lags, *LEVEL_INPUTS, *CALENDAR_INPUTS]

    @property
    def size(self) -> int:
        """Numbers in the sums of one horizon day."""
        return (len(self.inputs) + 1) ** 2 + len(ERRORS)


def model_rows(loads: DataFrame, holidays: DataFrame, targets=TARGETS, order: str = TS, clip: bool = True) -> DataFrame:
    """Numbered rows with each target's readings (``a_``), the same without gaps (``x_``), and the calendar inputs.

    Readings that are not finite count as missing and negative ones as 0 if ``clip`` is set. Gaps
    take the value before them, leading ones the first value.
    """
    read = lambda c: clip_non_negative(finite_or_null(c)) if clip else finite_or_null(c)
    rows = loads.select(KEY, F.col(order).alias(TS), *[read(c).alias(f"x_{c}") for c in targets])
    rows = rows.withColumns({f"a_{c}": F.col(f"x_{c}") for c in targets})
    rows = calendar.with_calendar_features(rows, holidays).withColumns(cyclical_time(TS))
    numbered = series.number_rows(rows.select(KEY, TS, *[f"{p}_{c}" for c in targets for p in "ax"], *CALENDAR_INPUTS))
    return cut_lineage(series.forward_fill(numbered.rows, [f"x_{c}" for c in targets], backfill=True), "model_rows")


def fit_scalers(rows: DataFrame, upto: DataFrame, targets=TARGETS) -> DataFrame:
    """``(station, upto, target, mean, scale, low, high)`` from the rows before each position ``upto`` of a station.

    ``low`` and ``high`` are the outermost hundredths, which keep spikes out of a forecast's inputs.
    """
    known = rows.join(cut_lineage(upto, "upto"), KEY).where(F.col(series.RN) < F.col("upto")).select(KEY, "upto", F.explode(F.array(*[
        F.struct(F.lit(c).alias("target"), F.col(f"a_{c}").alias("v")) for c in targets])).alias("r")).select(KEY, "upto", "r.*")
    group = [KEY, "upto", "target"]
    bounds = cut_lineage(known.groupBy(*group).agg(F.percentile_approx("v", [0.01, 0.99]).alias("q"))
                         .select(*group, F.col("q")[0].alias("low"), F.col("q")[1].alias("high")).where("low is not null"), "bounds")
    clipped = known.join(bounds, group).withColumn("v", F.when(F.col("v").isNotNull(), F.greatest("low", F.least("v", "high"))))
    return clipped.groupBy(*group, "low", "high").agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("sd")).select(
        *group, "mean", F.when(F.col("sd") > 0, F.col("sd")).otherwise(1.0).alias("scale"), "low", "high")


def level_inputs(x: np.ndarray, ends: np.ndarray, shape: Shape) -> np.ndarray:
    """The inputs that all points of a forecast share, for the forecasts made after the rows ``ends``, which follow each other."""
    first, days = ends[0] + 1 - shape.past, shape.past // STEPS_PER_DAY
    means = sliding_window_view(x[first:ends[-1] + 1], STEPS_PER_DAY).mean(axis=1)
    each = np.stack([means[d * STEPS_PER_DAY:][:len(ends)] for d in range(days)])
    return np.stack([each[-1], each.mean(axis=0), x[ends]], axis=1)


def row_inputs(x: np.ndarray, known: np.ndarray, rows: np.ndarray, day: int, shape: Shape) -> np.ndarray:
    """The other inputs of the points at ``rows`` on a horizon day; they are the same for every forecast that reaches the row."""
    back = np.arange(shape.past, 0, -STEPS_PER_DAY) + day * STEPS_PER_DAY
    return np.column_stack([np.ones(len(rows)), x[rows[:, None] - back], known[rows]])


def split_inputs(shape: Shape) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the inputs that ``row_inputs`` and ``level_inputs`` give."""
    levels = np.isin(shape.inputs, LEVEL_INPUTS)
    return np.flatnonzero(~levels), np.flatnonzero(levels)


def over_windows(values: np.ndarray, windows: int) -> np.ndarray:
    """``values`` of successive rows as (slot of the day, window): each window starts a row later."""
    return sliding_window_view(values, windows)


def by_slot(values: np.ndarray) -> np.ndarray:
    """``values`` of successive rows as (window, slot of the day)."""
    return sliding_window_view(values, STEPS_PER_DAY)


def running_sums(values: np.ndarray, size: int) -> np.ndarray:
    """The sum of each value and the ``size - 1`` after it, as far as there are so many."""
    total = np.cumsum(np.concatenate([np.zeros((1, *values.shape[1:])), values]), axis=0)
    return total[size:] - total[:-size]


def plain_sums(there: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``weighted_sums`` gives if all points with a reading weigh the same; then no point need be visited."""
    edge = np.zeros((STEPS_PER_DAY - 1, levels.shape[1] + 1))
    reach = running_sums(np.concatenate([edge, np.column_stack([np.ones(len(levels)), levels]), edge]), STEPS_PER_DAY)
    return reach * there[:, None], running_sums(there, STEPS_PER_DAY)


def weighted_sums(weights: Callable[[slice, np.ndarray], None], levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weight of each row and its products with ``levels``, over all windows that reach it, and the weight of each window.

    ``weights(part, out)`` sets the weights of some windows' points, by (window, slot of the day).
    """
    windows = len(levels)
    shared = np.vstack([np.ones(windows), levels.T])
    by_row, by_window = np.zeros((len(shared), windows + STEPS_PER_DAY - 1)), np.zeros(windows)
    band = np.empty((0, 0))
    for at in range(0, windows, TOGETHER):
        part = slice(at, min(at + TOGETHER, windows))
        n = part.stop - at
        rows = n + STEPS_PER_DAY - 1
        if n != len(band):
            # Read with rows one shorter than written, each window moves to the right by its number.
            band = np.zeros((n, rows + 1))
            points, out = band.ravel()[:n * rows].reshape(n, rows), band[:, :STEPS_PER_DAY]
        weights(part, out)
        by_row[:, at:at + rows] += shared[:, part] @ points
        by_window[part] = out @ SLOTS
    return by_row.T, by_window


def inverse_error_sums(missed: np.ndarray, there: np.ndarray, shared: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """``weighted_sums`` where each point weighs the inverse of its error, and the sum of the absolute errors.

    A point's error is that of its row in ``missed`` plus the window's in ``shared``. Rows without
    a reading are 0 in ``missed``, so what they add is known from the window and taken off at the end.
    """
    own, errors = by_slot(missed), np.empty(len(levels))
    room, nearest = np.empty((TOGETHER, STEPS_PER_DAY)), np.full((TOGETHER, STEPS_PER_DAY), NEAREST)

    def weigh(part: slice, weight: np.ndarray) -> None:
        error = room[:len(weight)]
        np.abs(np.add(own[part], shared[part, None], out=error), out=error)
        errors[part] = error @ SLOTS
        np.reciprocal(np.maximum(error, nearest[:len(error)], out=error), out=weight)

    by_row, by_window = weighted_sums(weigh, levels)
    gaps, alone = running_sums(1 - there, STEPS_PER_DAY), np.abs(shared)
    by_window = np.where(gaps < STEPS_PER_DAY, by_window - gaps / np.maximum(alone, NEAREST), 0)
    return by_row * there[:, None], by_window, errors.sum() - gaps @ alone


def held_errors(own: np.ndarray, shared: np.ndarray, actual: np.ndarray, weights: np.ndarray, lowest: float) -> float:
    """The weighted absolute errors of all windows' points; a forecast is its row's part plus its window's, and no less than ``lowest``."""
    own, actual, weights, out = by_slot(own), by_slot(actual), by_slot(weights), 0.0
    room, least = np.empty((TOGETHER, STEPS_PER_DAY)), np.full((TOGETHER, STEPS_PER_DAY), lowest)
    for at in range(0, len(shared), TOGETHER):
        part = slice(at, at + TOGETHER)
        error = room[:len(shared[part])]
        np.add(own[part], shared[part, None], out=error)
        if lowest > -np.inf:
            np.maximum(error, least[:len(error)], out=error)
        np.abs(np.subtract(error, actual[part], out=error), out=error)
        out += (np.multiply(error, weights[part], out=error) @ SLOTS).sum()
    return out


def block_sums(block: pd.DataFrame, model: pd.Series, shape: Shape) -> np.ndarray:
    """The sums that a block's windows add, for every horizon day: products of the fitted ones and errors of all.

    A row lies in up to a day's number of windows on each horizon day. Its own
    inputs are the same in all of them, so their products are taken once per row,
    times the weights of its points.
    """
    actual, position = block[f"a_{model.target}"].to_numpy(float), block[series.RN].to_numpy()
    known = block[CALENDAR_INPUTS].to_numpy(float)
    scaled = lambda v: (np.clip(v, model.low, model.high) - model["mean"]) / model.scale
    x, wanted = scaled(block[f"x_{model.target}"].to_numpy(float)), scaled(actual)
    weights = None if model.weights is None else np.reshape(model.weights, (shape.days, -1))
    out = np.zeros((shape.days, shape.size))
    by_row, by_window = split_inputs(shape)
    # The target's products stand behind those of the inputs.
    by_row_and_target = np.append(by_row, len(shape.inputs))
    # A window's number is the position of its first row.
    ends = np.flatnonzero(~block[series.HALO].to_numpy())
    number = position[ends] - shape.past + 1
    whole = (number >= 0) & (ends + shape.future < len(block))
    for fitted, first, stop in ((True, model.fit_from, model.fit_to), (False, model.held_from, model.held_to)):
        now = ends[whole & (number >= first) & (number < stop)]
        if not len(now) or not fitted and weights is None:
            continue
        levels = level_inputs(x, now, shape)
        for day in range(shape.days):
            rows = np.arange(now[0] + 1, now[-1] + 1 + STEPS_PER_DAY) + day * STEPS_PER_DAY
            inputs, y, sums = row_inputs(x, known, rows, day, shape), wanted[rows], out[day, -len(ERRORS):]
            there = (~np.isnan(y)).astype(float)
            y = np.where(there, y, 0)
            if weights is not None:
                own, shared = inputs @ weights[day, by_row], levels @ weights[day, by_window]
                sums[1 if fitted else 3] += running_sums(there, STEPS_PER_DAY).sum()
                missed = np.where(there, own - y, 0)
            if fitted:
                if weights is None:
                    reached, of_window = plain_sums(there, levels)
                else:
                    reached, of_window, error = inverse_error_sums(missed, there, shared, levels)
                    sums[0] += error
                both = np.column_stack([inputs, y])
                products = np.zeros((len(shape.inputs) + 1,) * 2)
                products[np.ix_(by_row_and_target, by_row_and_target)] = (both * reached[:, :1]).T @ both
                mixed = both.T @ reached[:, 1:]
                products[np.ix_(by_row_and_target, by_window)] = mixed
                products[np.ix_(by_window, by_row_and_target)] = mixed.T
                products[np.ix_(by_window, by_window)] = (levels * of_window[:, None]).T @ levels
                out[day, :-len(ERRORS)] += products.ravel()
            else:
                a, before = actual[rows], actual[rows - shape.past]
                counts = (a > MAPE_FLOOR) & ~np.isnan(before)
                a, share = np.where(counts, a, 0), np.divide(1, a, out=np.zeros(len(a)), where=counts)
                sums[2] += held_errors(missed, shared, np.zeros(len(a)), there, -np.inf)
                sums[4] += held_errors(own * model.scale + model["mean"], shared * model.scale, a, share, shape.lowest)
                sums[5] += running_sums(counts.astype(float), STEPS_PER_DAY).sum()
    return out.ravel()


def over_blocks(rows: DataFrame, models: DataFrame, shape: Shape, keys: list[str], results: dict[str, tuple[str, pa.DataType]],
                found: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """``found(block, models)`` for every block of rows and the models of its station: the models' ``keys`` and the ``results``.

    Each block also has the rows around it that its windows reach.
    """
    blocked = series.with_blocks(rows.drop(TS), shape.past - 1, shape.future, BLOCK_ROWS)
    places = cut_lineage(blocked.where(~F.col(series.HALO)).select(KEY, series.BLOCK).distinct(), "blocks")
    # By their size, Spark would put the blocks into few tasks, but their windows take long.
    tasks = places.count() // TASK_BLOCKS + 1
    dealt = lambda df: df.repartition(tasks, KEY, series.BLOCK).groupBy(KEY, series.BLOCK)

    def read(block: pa.Table, own: pa.Table) -> pa.Table:
        # Whole tables turn into pandas much faster than columns one by one, and the station's name is not needed on every row.
        schema = pa.schema([own.schema.field(k) for k in keys] + [(name, kind) for name, (_, kind) in results.items()])
        if not block.num_rows or not own.num_rows:
            return schema.empty_table()
        out = found(block.drop_columns([KEY]).to_pandas().sort_values(series.RN, ignore_index=True), own.to_pandas())
        return pa.Table.from_pandas(out, schema, preserve_index=False) if len(out) else schema.empty_table()

    made = ", ".join(f"{name} {kind}" for name, kind in [*models.select(*keys).dtypes, *((name, kind) for name, (kind, _) in results.items())])
    return dealt(blocked).cogroup(dealt(models.join(places, KEY))).applyInArrow(read, made)


def add_up(states: DataFrame, keys: list[str]) -> DataFrame:
    """One ``state`` per group: the sums of all its blocks, number by number.

    A station has few blocks, often one, so their states stay whole. Those of a model that
    all stations share are taken apart, as each task then adds up its own before they are shuffled.
    """
    if KEY in keys:
        both = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
        found = states.groupBy(*keys).agg(F.collect_list("state").alias("s"))
        return found.select(*keys, F.when(F.size("s") == 1, F.col("s")[0]).otherwise(
            F.aggregate(F.slice("s", 2, F.size("s")), F.col("s")[0], both)).alias("state"))
    summed = states.select(*keys, F.posexplode("state")).groupBy(*keys, "pos").agg(F.sum("col").alias("v"))
    return summed.groupBy(*keys).agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "v"))), lambda s: s["v"]).alias("state"))


def window_sums(rows: DataFrame, models: DataFrame, shape: Shape, keys: list[str]) -> DataFrame:
    """The sums of all windows per group of ``keys``: the station, the target, and whatever else tells models apart."""
    def found(block: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        return own[keys].assign(state=[block_sums(block, m, shape) for _, m in own.iterrows()])

    return add_up(over_blocks(rows, models, shape, keys, {"state": ("array<double>", pa.list_(pa.float64()))}, found), keys)


def solve(state: np.ndarray, shape: Shape, drop_rate: float, used: np.ndarray | None = None) -> np.ndarray | None:
    """Weights of every horizon day from its sums; None if a day has no points. Inputs whose numbers ``used`` lacks get none."""
    if not 0 <= drop_rate < 1:
        raise ValueError(f"drop_rate {drop_rate} is not in [0, 1)")
    n, out = len(shape.inputs), []
    used = np.arange(n) if used is None else used
    for sums in np.reshape(state, (shape.days, -1)):
        products = sums[:-len(ERRORS)].reshape(n + 1, n + 1)
        if products[0, 0] <= 0:
            return None
        square = products[np.ix_(used, used)]
        penalty = np.diag(square) * drop_rate / (1 - drop_rate) + 1e-6 * products[0, 0]
        penalty[used == 0] = 0
        weights = np.zeros(n)
        weights[used] = np.linalg.solve(square + np.diag(penalty), products[used, n])
        out.append(weights)
    return np.concatenate(out)


def solved(state: Column, shape: Shape, drop_rate: float) -> Column:
    @F.pandas_udf("array<double>")
    def weights(states: pd.Series) -> pd.Series:
        return pd.Series([solve(s, shape, drop_rate) for s in states], dtype=object)

    return weights(state)


def combined(state: Column, prior: Column, shape: Shape, day_weights: list[float]) -> Column:
    """A state whose products, times the weight of their horizon day, are added to those of ``prior``; the errors stay."""
    products = shape.size - len(ERRORS)
    weight = F.array(*map(F.lit, day_weights))
    day, place = lambda i: F.floor(i / shape.size).cast("int"), lambda i: i % shape.size
    return F.transform(F.arrays_zip(state.alias("s"), prior.alias("p")), lambda x, i: F.when(place(i) >= products, x["s"]).otherwise(
        x["s"] * F.get(weight, day(i)) + x["p"]))


def errors(state: Column, shape: Shape) -> Column:
    """Per horizon day the ``ERRORS`` of a state, as an array of structs."""
    first = shape.size - len(ERRORS)
    return F.transform(F.sequence(F.lit(0), F.lit(shape.days - 1)), lambda d: F.struct(
        (d + 1).alias("day"), *[F.get(state, d * shape.size + first + i).alias(name) for i, name in enumerate(ERRORS)]))


def train(rows: DataFrame, jobs: DataFrame, shape: Shape, epochs: int = 2, drop_rate: float = DROP_RATE,
          keys: tuple[str, ...] = (KEY, "target"), day_weights: list[float] | None = None) -> DataFrame:
    """``jobs`` with the ``weights`` of the best epoch, its ``state``, ``best_epoch``, ``history`` and ``errors``.

    ``jobs`` has a row per station and target: the scalers, and the numbers of
    the windows to fit (``fit_from`` up to ``fit_to``) and to validate
    (``held_from`` up to ``held_to``). With ``keys`` of the target alone, all
    stations share one model. A job may bring the ``weights`` and the state
    (``prior``) of a model to go on from: its weights compete as epoch 0, and the
    new windows' sums, times the weight of their horizon day, add to its state. The best epoch has the least absolute error on the
    validated windows, or on the fitted ones where none are validated; without
    any window to fit, ``weights`` is null.
    """
    keys = list(keys)
    bare = jobs if "weights" in jobs.columns else jobs.withColumn("weights", F.lit(None).cast("array<double>"))
    # Stored, they no longer share the plan of ``rows``, with which they are grouped.
    bare = cut_lineage(bare, "window_jobs")
    current, runs = bare, None
    share = lambda e, kind: F.try_divide(F.aggregate(e, F.lit(0.0), lambda a, x: a + x[f"{kind}_error"]),
                                         F.aggregate(e, F.lit(0.0), lambda a, x: a + x[f"{kind}_points"]))
    for epoch in range(epochs + 1):
        sums = window_sums(rows, current, shape, keys)
        if "prior" in bare.columns:
            sums = sums.join(bare.select(*keys, "prior"), keys).select(*keys, combined(
                F.col("state"), F.col("prior"), shape, day_weights or [1.0] * shape.days).alias("state"))
        sums = cut_lineage(sums, "window_sums")
        used = cut_lineage(current.select(*keys, "weights").distinct(), "weights")
        done = sums.join(used, keys).where("weights is not null").withColumn("errors", errors(F.col("state"), shape)).select(
            *keys, F.lit(epoch).alias("epoch"), "weights", "state", "errors",
            share(F.col("errors"), "fit").alias("fit_loss"), share(F.col("errors"), "held").alias("held_loss"))
        runs = done if runs is None else runs.union(done)
        if epoch < epochs:
            following = sums.select(*keys, solved(F.col("state"), shape, drop_rate).alias("weights"))
            current = cut_lineage(bare.drop("weights").join(following, keys), "epoch")
    loss = F.struct(F.coalesce("held_loss", "fit_loss"), "epoch")
    best = runs.groupBy(*keys).agg(
        F.min_by(F.struct("weights", "state", "errors", F.col("epoch").alias("best_epoch")), loss).alias("b"),
        F.array_sort(F.collect_list(F.struct("epoch", "fit_loss", "held_loss"))).alias("history"))
    return cut_lineage(bare.drop("weights").join(best.select(*keys, "b.*", "history"), keys, "left"), "models")


def forecast(rows: DataFrame, models: DataFrame, shape: Shape) -> DataFrame:
    """``(station, target, number, step, forecast)`` for the windows numbered ``held_from`` up to ``held_to``.

    Only the context and the calendar of the steps are read; no forecast is below the shape's lowest value.
    """
    by_row, by_window = split_inputs(shape)

    def found(block: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame()]
        ends = np.flatnonzero(~block[series.HALO].to_numpy())
        number = block[series.RN].to_numpy()[ends] - shape.past + 1
        known = block[CALENDAR_INPUTS].to_numpy(float)
        for _, m in own.iterrows():
            x = (np.clip(block[f"x_{m.target}"].to_numpy(float), m.low, m.high) - m["mean"]) / m.scale
            at = (number >= max(0, m.held_from)) & (number < m.held_to) & (ends + shape.future < len(block))
            if m.weights is None or not at.any():
                continue
            weights, now = np.reshape(m.weights, (shape.days, -1)), ends[at]
            shared = level_inputs(x, now, shape) @ weights[:, by_window].T
            rows = np.arange(now[0] + 1, now[-1] + 1 + STEPS_PER_DAY)
            said = np.concatenate([over_windows(row_inputs(x, known, rows + day * STEPS_PER_DAY, day, shape) @ weights[day, by_row], len(now)).T
                                   + shared[:, [day]] for day in range(shape.days)], axis=1)
            out.append(pd.DataFrame({KEY: m[KEY], "target": m.target, "number": np.repeat(number[at], shape.future),
                                     "step": np.tile(np.arange(1, shape.future + 1), at.sum()),
                                     "forecast": np.maximum(shape.lowest, said * m.scale + m["mean"]).ravel()}))
        return pd.concat(out[1:] or out)

    return over_blocks(rows, cut_lineage(models.where("weights is not null"), "forecast_jobs"), shape, [KEY, "target"], {
        "number": ("long", pa.int64()), "step": ("int", pa.int32()), "forecast": ("double", pa.float64())}, found)
