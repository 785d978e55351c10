"""Build and validate image columns: ``struct<height, width, pixels>`` with row-major pixels."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, size, struct, when

from driftlens.constants import MAX_PIXEL_VALUE
from driftlens.functions.vectors import all_between

# An image dimension, given as a column name or a literal size.
Dimension = str | int


def make_image_struct(
    height: Dimension = "height", width: Dimension = "width", pixels: str = "gray"
) -> Column:
    """Build an image struct from a pixel array and its dimensions."""
    return struct(
        _length(height).alias("height"),
        _length(width).alias("width"),
        col(pixels).alias("pixels"),
    )


def is_valid_image(
    height: Dimension = "height", width: Dimension = "width", pixels: str = "gray"
) -> Column:
    """Check for positive dimensions, a matching pixel count and pixel values from 0 to 255."""
    valid_size, valid_length, valid_range = _validation_checks(
        height, width, pixels
    ).values()
    return valid_size & valid_length & valid_range


def get_invalid_reason(
    height: Dimension = "height", width: Dimension = "width", pixels: str = "gray"
) -> Column:
    """Return the name of the first failed validation check, or null if the image is valid."""
    checks = _validation_checks(height, width, pixels)
    return coalesce(
        *[when(~ok.eqNullSafe(True), reason) for reason, ok in checks.items()]
    )


def _length(side: Dimension) -> Column:
    return col(side) if isinstance(side, str) else lit(side)


def _validation_checks(
    height: Dimension, width: Dimension, pixels: str
) -> dict[str, Column]:
    num_rows = _length(height)
    num_cols = _length(width)
    return {
        "bad_size": (num_rows >= 1) & (num_cols >= 1),
        "wrong_length": size(pixels) == num_rows.cast("bigint") * num_cols,
        "bad_level": all_between(col(pixels), 0, MAX_PIXEL_VALUE),
    }
