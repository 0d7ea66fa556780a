"""Weeks in which a share shifts: the best split of a series of counts into stretches of one share."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def monday(time: str | Column) -> Column:
    """The Monday of an instant's week in UTC, whatever the session's time zone."""
    day = F.floor(F.unix_micros(F.col(time) if isinstance(time, str) else time) / 86_400_000_000)
    return F.date_add(F.lit("1970-01-01").cast("date"), (day - F.pmod(day + 3, F.lit(7))).cast("int"))  # that day was a Thursday


def misfit(n: int, k: int) -> float:
    """Twice the negative log likelihood of ``k`` hits in ``n`` trials under their own share."""
    return -2 * sum(x * math.log(x / n) for x in (k, n - k) if x)


def best_split(trials: list[int], hits: list[int]) -> list[int]:
    """Where the segments start: the least sum of misfits plus twice the log of all trials for each further segment.

    Ties go to fewer segments, then to earlier starts.
    """
    total_n, total_k = [0], [0]
    for n, k in zip(trials, hits, strict=True):
        total_n.append(total_n[-1] + n)
        total_k.append(total_k[-1] + k)
    penalty = 2 * math.log(total_n[-1])
    best: list[tuple[float, int, tuple[int, ...]]] = [(-penalty, 0, ())]
    for end in range(1, len(total_n)):
        options = ((best[i][0] + penalty + misfit(total_n[end] - total_n[i], total_k[end] - total_k[i]), best[i][1] + 1, best[i][2] + (i,))
                   for i in range(end))
        best.append(min(options, key=lambda o: (round(o[0], 9), *o[1:])))  # sums that differ by rounding only are ties
    return list(best[-1][2])


def share_segments(weekly: DataFrame, group: str) -> DataFrame:
    """Per ``group`` the stretches of weeks with one share; ``weekly`` holds group, week, comments and flagged.

    Only weekly counts reach a task, at most 53 a year and group.
    """
    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("week")
        starts = best_split(rows["comments"].tolist(), rows["flagged"].tolist())
        parts = [rows.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(rows)], strict=True)]
        return pd.DataFrame({
            group: rows[group].iloc[0], "segment": range(1, len(parts) + 1), "first_week": [p["week"].iloc[0] for p in parts],
            "last_week": [p["week"].iloc[-1] for p in parts], "comments": [p["comments"].sum() for p in parts],
            "flagged": [p["flagged"].sum() for p in parts]})

    return weekly.groupBy(group).applyInPandas(
        split, f"{group} string, segment bigint, first_week date, last_week date, comments bigint, flagged bigint")
