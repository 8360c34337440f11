"""Carrying one cursor per phrase through its loads, inside Spark tasks.

Rows have been counted before: what is left per phrase are the first rows of each minute and sums
over the others, each with the minute in which its id was valid before. This module depends on numpy
and pandas only, so it can travel to Python workers by value.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

MINUTE = 60_000_000
#: ``published`` of rows that cannot move a cursor.
NEVER = -(2**62)
COLUMNS = ["minute", "rows", "before", "published"]
OUTPUT_SCHEMA = "run_id string, selected bigint, clean_count bigint, gate_passed boolean, cursor_before bigint, cursor_after bigint"


def micros(value: dt.datetime) -> int:
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return int(value.timestamp()) * 1_000_000 + value.microsecond


class Ahead:
    """What lies ahead of a phrase's cursor, read as far as a load needs it."""

    def __init__(self, pieces: Iterator[pd.DataFrame]):
        self.pieces, self.read_to = pieces, NEVER
        self.parts = {True: np.empty((0, 4), np.int64), False: np.empty((0, 4), np.int64)}

    def window(self, low: int, high: int, cap: int | None) -> np.ndarray:
        """Rows of the minutes from ``low`` to ``high``: the first ``cap`` single rows, or all as sums."""
        for single, part in self.parts.items():
            self.parts[single] = part[np.searchsorted(part[:, 0], low) :]
        while self.read_to <= high and not (cap and len(self.parts[True]) >= cap):
            piece = next(self.pieces, None)
            if piece is None:
                self.read_to = 2**62
                break
            values, single = piece[COLUMNS].to_numpy(np.int64), (piece["place"] > 0).to_numpy()
            self.read_to = int(values[-1, 0])
            kept = values[:, 0] >= low
            for kind in (True, False):
                self.parts[kind] = np.concatenate([self.parts[kind], values[kept & (single == kind)]])
        part = self.parts[bool(cap)]
        return part[: np.searchsorted(part[:, 0], high, side="right")][:cap]


def _by_phrase(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, pd.DataFrame]]:
    for batch in batches:
        for phrase, piece in batch.groupby("phrase", sort=False):
            yield phrase, piece


def carry_cursors(plans: dict[str, list[dict]], starts: dict[str, int]) -> Callable:
    """The function for each partition, whose rows are sorted by phrase, minute and place.

    ``plans`` has each phrase's loads in order. A load with an explicit start comes with its outcome
    and only moves the cursor on. A row is a repeat if its id was valid before in a minute of the
    load's window, so comparing minutes gives the clean rows of any window.
    """

    def carry(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = _by_phrase(batches)
        waiting = next(pieces, None)

        def of_phrase(phrase: str) -> Iterator[pd.DataFrame]:
            nonlocal waiting
            while waiting is not None and waiting[0] == phrase:
                piece = waiting[1]
                waiting = next(pieces, None)
                yield piece

        while waiting is not None:
            phrase = waiting[0]
            own = of_phrase(phrase)
            ahead, cursor, out = Ahead(own), starts[phrase], []
            for run in plans[phrase]:
                before = cursor
                if run["fixed"]:
                    selected, clean, passed, latest = run["selected"], run["clean"], run["passed"], run["high_water"]
                else:
                    low = cursor // MINUTE * MINUTE
                    _, rows, earlier, published = ahead.window(low, run["end"] // MINUTE * MINUTE, run["cap"]).T
                    new = earlier < low
                    selected, clean = int(rows.sum()), int(rows[new].sum())
                    passed = not selected or not (selected - clean) / selected > run["limit"]
                    latest = int(published[new].max(initial=NEVER))
                if passed:
                    cursor = max(cursor, latest)
                out.append((run["run_id"], selected, clean, passed, before, cursor))
            for _ in own:
                pass  # rows after the last load's window
            yield pd.DataFrame(out, columns=[c.split()[0] for c in OUTPUT_SCHEMA.split(", ")])

    return carry
