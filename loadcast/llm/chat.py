"""Chat formatting with minimum-cost repair of the turns' roles.

A legal conversation may open with a system turn, then user and assistant take
turns. Dynamic programming over that automaton finds the cheapest mix of
merging a turn into the one before, giving it another role, and inserting empty
turns. Long conversations are cut into pieces: each piece has a table of costs
from every state to every other, the tables of a conversation are chained, and
then every piece is repaired and rendered on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.runtime import cut_lineage

# States: nothing said yet, or the role of the last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ["", "system", "user", "assistant"]
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, INSERT, RELABEL = 1, 2, 3
NEVER = 1e9
PIECE_TURNS = 512
OPEN, CLOSE = "<|im_start|>{}\n", "<|im_end|>\n"


def inserted(state: int, role: int) -> tuple[int, ...] | None:
    """Empty turns that make ``role`` legal after ``state``; None if nothing does."""
    if role in FOLLOWS[state]:
        return ()
    return next(((between,) for between in FOLLOWS[state] if role in FOLLOWS[between] and role != state), None)


def step_costs(said: int) -> np.ndarray:
    """Cost of each state to each next state for a turn whose stated role is ``said`` (0: none of the three)."""
    costs = np.full((4, 4), NEVER)
    for state in range(4):
        for role in (SYSTEM, USER, ASSISTANT):
            empty = inserted(state, role)
            gap = MERGE if role == state else NEVER if empty is None else INSERT * len(empty)
            costs[state, role] = gap + RELABEL * (role != said)
    return costs


STEPS = [step_costs(said) for said in range(4)]
# A conversation may not end with the system turn; an empty user turn follows it.
LAST = np.array([0, INSERT, 0, 0])


def chain(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cheapest cost over both parts for every pair of outer states."""
    return (a[:, :, None] + b[None]).min(axis=1)


@lru_cache(maxsize=10_000)
def piece_costs(said: tuple[int, ...]) -> tuple[float, ...]:
    total = STEPS[said[0]]
    for role in said[1:]:
        total = chain(total, STEPS[role])
    return tuple(total.ravel().tolist())


def repair(said: tuple[int, ...], entry: int, leave: int) -> list[int]:
    """The cheapest role of every turn from state ``entry`` to ``leave``; ties go to the earlier state."""
    costs, back = np.full(4, NEVER), []
    costs[entry] = 0
    for role in said:
        reach = costs[:, None] + STEPS[role]
        back.append(reach.argmin(axis=0))
        costs = reach.min(axis=0)
    roles = [leave]
    for came in reversed(back[1:]):
        roles.append(int(came[roles[-1]]))
    return roles[::-1]


def render(said: tuple[int, ...], texts: list[str | None], entry: int, leave: int, last: bool) -> tuple[int, int, int, str]:
    """Counts of merges, relabels and insertions, and the piece's text.

    A turn closes when the next one opens, so pieces join up to the whole conversation.
    """
    out, state, merged, relabelled, empty = [], entry, 0, 0, 0

    def turn(role: int) -> None:
        nonlocal state
        out.append((CLOSE if state else "") + OPEN.format(ROLES[role]))
        state = role

    for stated, role, text in zip(said, repair(said, entry, leave), texts):
        relabelled += stated != role
        if role == state:
            merged += 1
            out.append("\n")
        else:
            for between in inserted(state, role):
                turn(between)
                empty += 1
            turn(role)
        out.append(text or "")
    if last:
        if state == SYSTEM:
            turn(USER)
            empty += 1
        out.append(CLOSE)
    return merged, relabelled, empty, "".join(out)


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of up to ``PIECE_TURNS`` rows of one conversation, each with its cost table. Rows come sorted.

    A run that is open at the end of a batch goes on in the next one.
    """
    known = {role: i for i, role in enumerate(ROLES) if role}
    columns = ["conv", "place", "said", "texts", "costs"]
    first, said, texts = (None, 0), [], []

    def piece() -> tuple:
        return *first, said, texts, piece_costs(tuple(said))

    for batch in batches:
        rows = []
        for conv, place, role, text in zip(*(batch[c].tolist() for c in ("conv", "place", "role", "text"))):
            if said and (conv != first[0] or len(said) == PIECE_TURNS):
                rows.append(piece())
                said, texts = [], []
            if not said:
                first = conv, place
            said.append(known.get(role, 0))
            texts.append(text)
        if rows:
            yield pd.DataFrame(rows, columns=columns)
    if said:
        yield pd.DataFrame([piece()], columns=columns)


def format_chats(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """``conv_id, part, n_parts, n_turns, n_merged, n_relabelled, n_inserted, text`` for every conversation.

    Turns are taken in order of ``turn``, then role and text; null turns come
    first and repeated rows count as turns. A role other than system, user and
    assistant, or null, has to be relabelled; a null text is empty. Rows with a
    null ``conv_id`` form one conversation. A conversation of up to
    ``PIECE_TURNS`` turns is one row; the texts of a longer one's parts, joined
    in order, are the whole.
    Other columns are not read; an empty table gives no rows.
    """
    key = F.to_json(F.struct(F.col(conv_id).alias("id")))
    order = ["conv", "turn", "role", "text", "row"]
    # Ranges spread a very long conversation over many tasks.
    spread = (turns.select(key.alias("conv"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"),
                           F.monotonically_increasing_id().alias("row"))
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .select("conv", "role", "text", F.monotonically_increasing_id().alias("place")))
    pieces = cut_lineage(spread.mapInPandas(
        _pieces, "conv string, place long, said array<int>, texts array<string>, costs array<double>"), "chat-pieces")

    @F.pandas_udf("array<struct<entry: int, leave: int>>")
    def ways(tables: pd.Series) -> pd.Series:
        return pd.Series([cheapest_way([np.array(t["costs"]).reshape(4, 4) for t in conv]) for conv in tables], dtype=object)

    chained = (pieces.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("place", "costs"))).alias("tables"),
                                           F.sum(F.size("said")).alias("turns"))
               .select("turns", F.size("tables").alias("n_parts"), F.col("tables.place").alias("places"), ways("tables").alias("ways"))
               .select("turns", "n_parts", F.posexplode(F.arrays_zip("places", "ways")).alias("part", "w"))
               .select("turns", "n_parts", "part", F.col("w.places").alias("place"), "w.ways.*"))

    @F.pandas_udf("n_merged long, n_relabelled long, n_inserted long, text string")
    def rendered(said: pd.Series, texts: pd.Series, entry: pd.Series, leave: pd.Series, last: pd.Series) -> pd.DataFrame:
        rows = [render(tuple(map(int, s)), t, e, x, z) for s, t, e, x, z in zip(said, texts, entry, leave, last)]
        return pd.DataFrame(rows, columns=["n_merged", "n_relabelled", "n_inserted", "text"])

    def parts(chosen: Column) -> DataFrame:
        return (pieces.join(chained.where(chosen), "place")
                .withColumn("r", rendered("said", "texts", "entry", "leave", F.col("part") == F.col("n_parts") - 1))
                .select("conv", "part", "n_parts", F.size("said").cast("long").alias("n_turns"), "r.*"))

    # Ranges may end within a conversation; the parts of a short one are put together again.
    torn = (F.col("n_parts") > 1) & (F.col("turns") <= PIECE_TURNS)
    counts = ["n_turns", "n_merged", "n_relabelled", "n_inserted"]
    mended = parts(torn).groupBy("conv").agg(
        F.lit(0).alias("part"), F.lit(1).alias("n_parts"), *[F.sum(c).alias(c) for c in counts],
        F.array_join(F.sort_array(F.collect_list(F.struct("part", "text")))["text"], "").alias("text"))
    id_type = turns.schema[conv_id].dataType
    return parts(~torn).union(mended).select(
        F.get_json_object("conv", "$.id").cast(id_type).alias("conv_id"), "part", "n_parts", *counts, "text")


def cheapest_way(tables: list[np.ndarray]) -> list[dict[str, int]]:
    """The states in which the cheapest repair enters and leaves each piece of a conversation."""
    costs, back = np.array([0, NEVER, NEVER, NEVER]), []
    for table in tables:
        reach = costs[:, None] + table
        back.append(reach.argmin(axis=0))
        costs = reach.min(axis=0)
    leave, ways = int((costs + LAST).argmin()), []
    for came in reversed(back):
        ways.append({"entry": int(came[leave]), "leave": leave})
        leave = int(came[leave])
    return ways[::-1]
