"""Groups of rows that lie together in a sorted partition, one after another."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of ``key`` (never null), from batches sorted by it."""
    waiting: list[pa.Table] = []
    value = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        keys = table[key].to_numpy()
        cuts = np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1) if len(keys) else []
        for start, end in zip(cuts, [*cuts[1:], len(keys)], strict=True):
            if waiting and keys[start] != value:
                yield pa.concat_tables(waiting)
                waiting = []
            value = keys[start]
            waiting.append(table.slice(start, end - start))
    if waiting:
        yield pa.concat_tables(waiting)
