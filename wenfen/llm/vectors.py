"""Fixed-point vectors: float components as integers, so that sums and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored

#: Largest size of an integer component; squared distances then fit 64 bits with room for a transform.
LARGEST = 1 << 24


def fixed_point(vectors: DataFrame, key: str, vector: str, scale: int, width: int, *others: str) -> DataFrame:
    """(key, v array<int>, others...) with v = floor(scale * component), as a written table.

    Left out are vectors that are null, have another width, or hold a null or a
    non-finite component. A component beyond `LARGEST` after scaling stops the
    job with an error: its distances would not be exact.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    too_large = F.raise_error(F.lit(f"a vector component exceeds {LARGEST / scale:g}")).cast("int")

    def fixed(x):
        y = x.cast("double") * scale
        return F.when(F.abs(y) <= LARGEST, F.floor(y).cast("int")).otherwise(too_large)

    kept = vectors.filter((F.size(vector) == width) & finite)
    return stored(kept.select(F.col(key), F.transform(vector, fixed).alias("v"), *others), "fixed_point")


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The rows of a list column without nulls, each of `width` numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
