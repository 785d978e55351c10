"""Tile constants and helpers shared by the frame operators."""

from pyspark.sql import DataFrame

from driftlens.functions.picture import is_valid_image
from driftlens.operators.lookup import BROADCAST_ROWS, lookup_join

TILE_SIDE = 64
TILE_KEY = ["frame_id", "tile_row", "tile_col"]


def filter_valid_tiles(tiles: DataFrame) -> DataFrame:
    """Keep the tiles with complete pixel data. Duplicates are not removed."""
    return tiles.filter(is_valid_image(TILE_SIDE, TILE_SIDE))


def join_frame_stats(
    tiles: DataFrame, frame_stats: DataFrame, width: int = 1
) -> DataFrame:
    """Join each tile to its frame's row in the materialized ``frame_stats``.

    ``width`` is the approximate number of values per row and scales down the broadcast threshold.
    """
    salt_cols = ["tile_row", "tile_col"]
    threshold = BROADCAST_ROWS // width
    return lookup_join(
        tiles, frame_stats, "frame_id", salt_by=salt_cols, broadcast_rows=threshold
    )
