"""Operations on fixed-length vectors, as Spark columns and as Arrow or NumPy batches in a task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_repeat,
    concat,
    expr,
    get,
    lit,
    reverse,
    sequence,
    transform,
    when,
)

from driftlens.constants import ROTATION_ANGLES, IMAGE_SIZE
from driftlens.functions.udfs import arrow_slice_udf


def total(values: Column) -> Column:
    """Sum an array's elements in double precision."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def sum_of_squares(values: Column) -> Column:
    """Compute the squared L2 norm of a vector in double precision."""
    doubles = values.cast("array<double>")
    return aggregate(doubles, lit(0.0), lambda acc, x: acc + x * x)


def all_between(values: Column, low: int, high: int) -> Column:
    """Check that all elements are from ``low`` to ``high`` inclusive, with no nulls or NaNs."""
    # array_contains returns null if the value is absent and the array contains a null.
    # Unlike forall, it supports codegen.
    no_nulls = ~array_contains(values, lit(low - 1).cast("byte"))
    return (array_min(values) >= low) & (array_max(values) <= high) & no_nulls


def pad_vector(
    values: Column, length: int, filler: int = 0, kind: str = "float"
) -> Column:
    """Cast a vector of at most ``length`` elements to ``array<kind>`` and pad it to that length."""
    parts = values, array_repeat(lit(filler), length)
    return F.slice(concat(*[part.cast(f"array<{kind}>") for part in parts]), 1, length)


def as_matrix(features: Column, side: int = IMAGE_SIZE) -> Column:
    """Reshape a flattened square image into an array of rows."""
    starts = sequence(lit(1), lit(side * side), lit(side))
    return transform(starts, lambda start: F.slice(features, start, side))


def rotate_features(features: Column, angle: Column, side: int = IMAGE_SIZE) -> Column:
    """Rotate a flattened square image counter-clockwise by 0, 90, 180 or 270 degrees."""
    # A 90-degree rotation reads the columns from right to left. Spark constant-folds the indices.
    index_exprs = [
        f"sequence({col}, {side * side - 1}, {side})" for col in reversed(range(side))
    ]
    rotated_90 = transform(
        expr(f"concat({', '.join(index_exprs)})"), lambda i: get(features, i)
    )
    return (
        when(angle == 0, features)
        .when(angle == 90, rotated_90)
        .when(angle == 180, reverse(features))
        .when(angle == 270, reverse(rotated_90))
    )


@arrow_slice_udf("binary")
def pack(vectors: pa.Array) -> pa.Array:
    """Serialise float vectors to bytes, avoiding per-element overhead in storage and shuffles."""
    return pa.array(
        [row.tobytes() for row in to_matrix(vectors).astype("<f4")], pa.binary()
    )


def unpack_vectors(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Deserialise a batch of vectors produced by ``pack`` into a matrix."""
    array = packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [array.offset, array.offset + len(array)]
    ]
    return np.frombuffer(data[start:end], "<f4").reshape(len(packed), -1)


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert an Arrow list array to a read-only matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one vector per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def rotated_copies(matrix: np.ndarray) -> list[np.ndarray]:
    """Rotate a batch of flattened square images by each angle in ``ROTATION_ANGLES``."""
    side = math.isqrt(matrix.shape[1])
    images = matrix.reshape(len(matrix), side, side)
    return [
        np.rot90(images, angle // 90, (1, 2)).reshape(matrix.shape)
        for angle in ROTATION_ANGLES
    ]
