"""Batches become Python objects a slice at a time, whatever their size."""

from __future__ import annotations

import pyarrow as pa

from wenfen.functions.batches import SLICE_ROWS, in_slices


def test_slices_are_bounded_and_keep_order():
    texts, seen = [None if i % 7 == 0 else f"a{i} b" for i in range(3 * SLICE_ROWS + 5)], []

    def split(few):
        seen.append(len(few))
        return [(t or "").split() for t in few]

    got = in_slices(pa.array(texts), split, pa.list_(pa.string()))
    assert got.to_pylist() == [(t or "").split() for t in texts]
    assert max(seen) <= SLICE_ROWS and sum(seen) == len(texts)
    assert in_slices(pa.array([], pa.string()), split, pa.list_(pa.string())).to_pylist() == []
