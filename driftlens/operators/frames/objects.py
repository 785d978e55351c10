"""Find connected dark objects in frames, including objects that span multiple tiles."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count_distinct,
    explode,
    expr,
    floor,
    inline,
    sequence,
    struct,
    when,
)

from driftlens import storage
from driftlens.functions.regions import find_connected_runs
from driftlens.functions.steps import to_arrow
from driftlens.functions.udfs import arrow_batch_udf
from driftlens.functions.vectors import to_matrix, total
from driftlens.operators.components import connected_components
from driftlens.operators.frames.tiles import (
    TILE_KEY,
    TILE_SIDE,
    filter_valid_tiles,
    join_frame_stats,
)

_TOP, _BOTTOM, _LEFT, _RIGHT = range(4)

_PIECE_FIELDS = (
    "piece",
    "area",
    "min_row",
    "first_col",
    "max_row",
    "min_col",
    "max_col",
)
_CONTACT_FIELDS = ("piece", "border", "low", "high")
_TILE_COMPONENTS_TYPE = pa.struct(
    {
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int32()))),
        "contacts": pa.list_(pa.struct(dict.fromkeys(_CONTACT_FIELDS, pa.int32()))),
    }
)


def find_dark_objects(tiles: DataFrame, block_size: int = 32) -> DataFrame:
    """Find the 8-connected components of the pixels at or below each frame's mean grey level.

    Each tile is first labelled locally. Tile components (pieces) that touch across a tile boundary
    are merged within blocks of ``block_size`` x ``block_size`` tiles, and then across blocks.
    """
    thresholds = storage.checkpoint(_compute_dark_thresholds(filter_valid_tiles(tiles)))
    valid_tiles = filter_valid_tiles(join_frame_stats(tiles, thresholds))
    labelled = valid_tiles.select(
        *TILE_KEY, _cut_into_pieces("gray", "dark_limit").alias("cut")
    )
    labelled = storage.checkpoint(labelled.distinct())

    edges = _find_cross_tile_edges(
        labelled.select(*TILE_KEY, inline("cut.contacts")), block_size
    )
    components = connected_components(edges, ["frame_id", "block_row", "block_col"])
    pieces = labelled.select(*TILE_KEY, inline("cut.pieces")).withColumn(
        "node", _piece_id()
    )
    return _aggregate_object_stats(pieces.join(components, "node", "left"))


def _compute_dark_thresholds(tiles: DataFrame) -> DataFrame:
    """Return each frame's mean grey level, rounded down, as ``dark_limit``."""
    sums = tiles.select(
        *TILE_KEY, total(F.col("gray")).cast("bigint").alias("levels")
    ).distinct()
    threshold = expr(f"sum(levels) div (count(*) * {TILE_SIDE**2})").cast("int")
    return sums.groupBy("frame_id").agg(threshold.alias("dark_limit"))


@arrow_batch_udf(_TILE_COMPONENTS_TYPE)
def _cut_into_pieces(gray: pa.Array, dark_limit: pa.Array) -> pa.Array:
    masks = to_matrix(gray) <= dark_limit.to_numpy()[:, None]
    return to_arrow(
        [
            _extract_tile_components(mask)
            for mask in masks.reshape(-1, TILE_SIDE, TILE_SIDE)
        ],
        _TILE_COMPONENTS_TYPE,
    )


def _extract_tile_components(mask: np.ndarray) -> tuple:
    """Return a tile's components and their pixel runs (contacts) along its four borders."""
    runs = find_connected_runs(mask)
    order = np.argsort(runs.component, kind="stable")
    row, start, end, component = (field[order] for field in runs)
    component_ids, offsets = np.unique(component, return_index=True)
    pieces = (
        component_ids,
        np.add.reduceat(end - start, offsets),
        row[offsets],
        start[offsets],
        np.maximum.reduceat(row, offsets),
        np.minimum.reduceat(start, offsets),
        np.maximum.reduceat(end - 1, offsets),
    )
    labels = np.full(mask.shape, -1)
    labels[mask] = np.repeat(runs.component, runs.end - runs.start)
    borders = np.stack([labels[0], labels[-1], labels[:, 0], labels[:, -1]])
    border, contact_start, contact_end, _ = find_connected_runs(borders >= 0)
    return pieces, (
        borders[border, contact_start],
        border,
        contact_start,
        contact_end - 1,
    )


def _piece_id() -> Column:
    return concat_ws("/", *TILE_KEY, "piece")


def _find_cross_tile_edges(contacts: DataFrame, block_size: int) -> DataFrame:
    """Find pairs of pieces that touch across tile boundaries. A border has at most 32 contacts."""
    is_vertical = F.col("border").isin(_LEFT, _RIGHT)
    before_boundary = F.col("border").isin(_BOTTOM, _RIGHT)
    row = F.col("tile_row").cast("bigint")
    col = F.col("tile_col").cast("bigint")
    section = when(is_vertical, row).otherwise(col)
    intervals = contacts.select(
        "frame_id",
        is_vertical.alias("upright"),
        (when(is_vertical, col).otherwise(row) + before_boundary.cast("int")).alias(
            "seam"
        ),
        section.alias("section"),
        before_boundary.alias("before_seam"),
        (section * TILE_SIDE + F.col("low")).alias("low"),
        (section * TILE_SIDE + F.col("high")).alias("high"),
        _piece_id().alias("first"),
        floor(row / block_size).alias("block_row"),
        floor(col / block_size).alias("block_col"),
    )
    # Pad both ends by one pixel to match diagonal neighbours, including those in the next tile
    # along the boundary.
    padded_low = F.col("low") - 1
    padded_high = F.col("high") + 1
    sections = sequence(floor(padded_low / TILE_SIDE), floor(padded_high / TILE_SIDE))
    padded_intervals = intervals.filter("before_seam").select(
        "frame_id",
        "upright",
        "seam",
        explode(sections).alias("section"),
        padded_low.alias("reach_low"),
        padded_high.alias("reach_high"),
        F.col("first").alias("second"),
    )
    return (
        intervals.filter(~F.col("before_seam"))
        .join(padded_intervals, ["frame_id", "upright", "seam", "section"])
        .filter(
            (F.col("low") <= F.col("reach_high"))
            & (F.col("high") >= F.col("reach_low"))
        )
        .select("frame_id", "block_row", "block_col", "first", "second")
    )


def _aggregate_object_stats(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per object.

    A piece with a null ``component`` touches no other piece and forms its own object.
    """
    top, left = (
        F.col(name).cast("bigint") * TILE_SIDE for name in ("tile_row", "tile_col")
    )
    first_pixel = struct(
        (top + F.col("min_row")).alias("first_row"),
        (left + F.col("first_col")).alias("first_col"),
    )
    objects = pieces.groupBy("frame_id", coalesce("component", "node")).agg(
        F.min(first_pixel).alias("first"),
        F.sum("area").alias("area"),
        count_distinct("tile_row", "tile_col").alias("tiles"),
        F.max(top + F.col("max_row")).alias("max_row"),
        F.min(left + F.col("min_col")).alias("min_col"),
        F.max(left + F.col("max_col")).alias("max_col"),
    )
    return objects.select(
        "frame_id", "first.*", "area", "tiles", "max_row", "min_col", "max_col"
    )
