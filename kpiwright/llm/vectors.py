"""Vectors in columns of arrays: which ones are usable, and how tasks see them as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """True for vectors with components, all of them finite numbers."""
    number = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(number & (F.size(vector) > 0), F.lit(False))


def common_width(vectors: DataFrame, id_col: str, vector_col: str) -> int:
    """Length of the vector with the least id, which all others are measured by; 0 for an empty table."""
    first = vectors.agg(F.min_by(F.size(vector_col), F.struct(F.col(id_col).isNull(), id_col, vector_col))).first()
    return first[0] or 0


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of vectors, none of them null and all ``width`` long, as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)
