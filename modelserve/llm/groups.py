"""Reading sorted partitions group by group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that hold all rows of their keys, from batches sorted by the key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy(zero_copy_only=False)
        others = np.flatnonzero(keys != keys[-1])
        if len(others):
            cut = int(others[-1]) + 1
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
