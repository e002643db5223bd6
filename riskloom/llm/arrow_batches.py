"""Arrow helpers that keep a task's memory bounded by bytes rather than rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; working arrays take up to a hundred times as much.
SLICE_BYTES = 1 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes in each; a longer text comes alone."""
    for batch in batches:
        texts = batch.column(column)
        ends = np.cumsum([0 if n is None else n for n in pa.compute.binary_length(texts).to_pylist()])
        begin = 0
        while begin < batch.num_rows:
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end
