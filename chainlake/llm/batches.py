"""Small slices of the frames that Spark hands to ``mapInPandas``, to bound what a task builds at once."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa

Batches = Iterator[pd.DataFrame]


def slices(batches: Batches, rows: int = 1000) -> Batches:
    """Slices of at most ``rows`` rows.

    Workers outlive their tasks, and Arrow keeps what it has freed for later
    use.  So that memory is given back after each frame.
    """
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows]
        pa.default_memory_pool().release_unused()
