"""Draw square patches from pictures, repeatably and without leaving the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    concat,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)


def sample_patch_corners(
    key: Column, height: Column, width: Column, size: int, count: int, seed: int
) -> Column:
    """Up to ``count`` distinct, uniformly drawn ``struct<top_row, left_col>``; null if none fits.

    The draw depends on ``seed`` and ``key`` alone. Floyd's method makes one draw per patch,
    however many positions the picture has.
    """
    columns = (width - size + 1).cast("bigint")
    positions = (height - size + 1) * columns

    def draw(chosen: Column, limit: Column) -> Column:
        pick = pmod(xxhash64(lit(seed).cast("bigint"), key, limit), limit + 1)
        return array_append(
            chosen, when(array_contains(chosen, pick), limit).otherwise(pick)
        )

    limits = sequence(greatest(positions - count, lit(0)), positions - 1)
    corners = transform(
        aggregate(limits, array().cast("array<bigint>"), draw),
        lambda place: struct(
            floor(place / columns).cast("int").alias("top_row"),
            (place % columns).cast("int").alias("left_col"),
        ),
    )
    return when((height >= size) & (width >= size), corners)


def extract_patch_pixels(
    pixels: Column, width: Column, corner: Column, size: int
) -> Column:
    """The row-major pixels of the patch at one of ``patch_corners``."""
    first = corner["top_row"] * width + corner["left_col"] + 1
    return concat(*[F.slice(pixels, first + row * width, size) for row in range(size)])
