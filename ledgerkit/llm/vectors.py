"""Vectors of whole numbers, as Spark columns and as numpy matrices.

Sums and products of whole numbers are exact, so results do not depend on how
rows are dealt over tasks.  Embeddings are put on a grid first (multiplied and
rounded down).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def whole(vector: Column) -> Column:
    """True for vectors that are there and have entries, none of them null."""
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull()), F.lit(False))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A row for each vector; all must have the same length."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = pc.unique(pc.list_value_length(vectors)).to_pylist()
    if len(lengths) > 1:
        raise ValueError(f"vectors of different lengths: {sorted(lengths)[:5]}")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), *(lengths or [0]))
