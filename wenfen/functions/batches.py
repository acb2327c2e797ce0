"""Arrow batches taken a few rows at a time, so that a batch never exists as Python objects as a whole."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa

SLICE_ROWS = 256


def in_slices(rows: pa.Array, use: Callable[[list], Iterable], kind: pa.DataType) -> pa.Array:
    """What `use` makes of each slice of rows, joined as one array of the given type."""
    parts = [pa.array(use(rows.slice(s, SLICE_ROWS).to_pylist()), kind) for s in range(0, len(rows), SLICE_ROWS)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)
