"""Reading vector columns: which rows hold a whole vector, and numpy matrices of Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_vector(column: str) -> Column:
    """True where ``column`` is a vector without NULL, NaN or infinite entries."""
    return F.col(column).isNotNull() & ~F.exists(
        column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """One row of doubles per vector; shorter vectors are filled up with zeros to the longest or ``width``."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    longest = max(int(sizes.max(initial=0)), width or 0)
    if (sizes == longest).all():
        return values.reshape(len(sizes), longest)
    out = np.zeros((len(sizes), longest))
    out[np.arange(longest) < sizes[:, None]] = values
    return out
