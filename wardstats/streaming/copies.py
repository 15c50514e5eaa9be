"""Dropping re-delivered feed rows, with a state that stays small however long a feed runs.

A feed numbers its rows, and copies share a number.  The numbers seen are kept as ranges, so a feed that
delivers nearly all of its numbers needs a handful of ranges, not an entry per row, and a copy is caught
however late it comes.  Neighbouring numbers belong to different keys, which spreads every batch, and a key
holds a bounded stretch of numbers, which bounds its ranges even where most numbers are missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

LANE_BITS = 6  # 64 keys take turns with consecutive numbers
STRETCH_BITS = 16  # each holds 65,536 numbers


def merged_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Half-open ranges joined where they touch or overlap."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.r_[True, starts[1:] > reach[:-1]])
    return starts[first], reach[np.r_[first[1:], len(starts)] - 1]


def _unseen(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    starts, ends = (np.array(side, np.int64) for side in (state.get if state.exists else ([], [])))
    for rows in frames:
        rows = rows.drop_duplicates("place")
        place = rows["place"].to_numpy()
        within = np.searchsorted(starts, place, "right") - 1
        new = (within < 0) | (place >= np.append(ends, 0)[within])
        if new.any():
            yield rows[new].drop(columns=["place", "lane", "stretch"])
            starts, ends = merged_ranges(np.append(starts, place[new]), np.append(ends, place[new] + 1))
    state.update((starts.tolist(), ends.tolist()))


def drop_copies(rows: DataFrame, number: str = "feed_seq") -> DataFrame:
    """The rows of a stream whose ``number`` has not come before.  It must not be null."""
    # Values pass through Python as text, which keeps every type exact.
    texts = rows.select(*[F.col(f.name).cast("string") for f in rows.schema], F.col(number).alias("at"))
    keyed = texts.select("*", F.pmod("at", F.lit(1 << LANE_BITS)).alias("lane"), F.shiftright("at", LANE_BITS).alias("place"),
                         F.shiftright("at", LANE_BITS + STRETCH_BITS).alias("stretch")).drop("at")
    passed = ", ".join(f"`{name}` string" for name in rows.columns)
    unseen = keyed.groupBy("lane", "stretch").applyInPandasWithState(
        _unseen, passed, "starts array<long>, ends array<long>", "append", GroupStateTimeout.NoTimeout)
    return unseen.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in rows.schema])

