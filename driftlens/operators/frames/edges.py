"""Compute edge magnitude across tile boundaries and downsample it to a feature vector per frame."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    collect_list,
    explode,
    first,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from driftlens import storage
from driftlens.constants import IMAGE_SIZE
from driftlens.functions.filters import inner_sobel_magnitude
from driftlens.functions.udfs import arrow_slice_udf
from driftlens.functions.vectors import to_vectors
from driftlens.operators.frames.tiles import (
    TILE_KEY,
    TILE_SIDE,
    filter_valid_tiles,
    join_frame_stats,
)

_NEIGHBOURHOOD_OFFSETS = tuple(product((-1, 0, 1), repeat=2))
# Destination slice for each neighbour offset, along one axis of a tile with a one-pixel halo.
_HALO_SLICES = {-1: slice(0, 1), 0: slice(1, -1), 1: slice(-1, None)}
_OUTPUT_PIXELS_PER_TASK = 1 << 18


def edges_across_seams(tiles: DataFrame) -> DataFrame:
    """Compute ``edges`` for each valid tile, matching a Sobel filter over the whole frame.

    Pixels adjacent to a missing tile are set to 0. Each tile sends its border pixels to its
    neighbours (halo exchange). The single aggregation that collects them also deduplicates rows
    before the shuffle.
    """
    halo_parts = [
        struct(
            (F.col("tile_row").cast("bigint") - down).alias("tile_row"),
            (F.col("tile_col").cast("bigint") - right).alias("tile_col"),
            lit(index).alias("place"),
            _halo_pixels(down, right).alias("pixels"),
        )
        for index, (down, right) in enumerate(_NEIGHBOURHOOD_OFFSETS)
    ]
    parts = {
        f"part_{index}": first(
            when(F.col("place") == index, F.col("pixels")), ignorenulls=True
        )
        for index in range(len(_NEIGHBOURHOOD_OFFSETS))
    }
    tiles_with_halo = (
        filter_valid_tiles(tiles)
        .select("frame_id", inline(array(*halo_parts)))
        .groupBy(TILE_KEY)
        .agg(*[part.alias(name) for name, part in parts.items()])
        .filter(F.col(f"part_{_NEIGHBOURHOOD_OFFSETS.index((0, 0))}").isNotNull())
    )
    return tiles_with_halo.select(
        "frame_id",
        F.col("tile_row").cast("int"),
        F.col("tile_col").cast("int"),
        _edges_with_margin(struct(*parts)).alias("edges"),
    )


def edge_features(tiles: DataFrame, side: int = IMAGE_SIZE) -> DataFrame:
    """Per frame, the default ``features`` of its uncut picture: edge strength, then resizing.

    A frame reaches from tile (0, 0) to its last usable row and column of tiles. Only the tiles
    that hold or border a sampled pixel are shuffled, at most (2 * side)² however large the frame.
    Each finds the output pixels that sample it, and their weighted shares are added up.
    """
    sizes = storage.checkpoint(
        filter_valid_tiles(tiles)
        .groupBy("frame_id")
        .agg(
            ((F.max("tile_row").cast("bigint") + 1) * TILE_SIDE).alias("height"),
            ((F.max("tile_col").cast("bigint") + 1) * TILE_SIDE).alias("width"),
        )
    )
    taps = {
        "down": _interpolation_taps("tile_row", "height", side),
        "across": _interpolation_taps("tile_col", "width", side),
    }
    is_needed = _is_near_tap("tile_row", "height", side) & _is_near_tap(
        "tile_col", "width", side
    )
    needed_tiles = (
        join_frame_stats(tiles, sizes).filter(is_needed).select(*tiles.columns)
    )
    sampled = (
        join_frame_stats(edges_across_seams(needed_tiles), sizes)
        .withColumns(taps)
        .withColumn("down", explode("down"))
        .withColumn(
            "edges", F.slice("edges", F.col("down.source") * TILE_SIDE + 1, TILE_SIDE)
        )
        .withColumn("across", explode("across"))
    )
    output_index = F.col("down.target") * side + F.col("across.target")
    value = (
        get("edges", "across.source") * F.col("down.weight") * F.col("across.weight")
    )
    # Each frame's single small row explodes into thousands, so size partitions by frame count.
    parallelism = tiles.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(sizes.count() * side * side / _OUTPUT_PIXELS_PER_TASK)
    )
    # Zero-fill so that output pixels that sample only missing tiles still get a row.
    zeros = posexplode(array_repeat(lit(0.0), side * side))
    zero_rows = sizes.repartition(num_partitions).select("frame_id", zeros)
    return (
        sampled.select("frame_id", output_index.alias("place"), value.alias("value"))
        .filter(F.col("value") != 0)
        .union(zero_rows)
        .repartition(num_partitions, "frame_id")
        .groupBy("frame_id", "place")
        .agg(F.sum("value").cast("float").alias("value"))
        .groupBy("frame_id")
        .agg(
            sort_array(collect_list(struct("place", "value")))["value"].alias(
                "features"
            )
        )
    )


def _halo_pixels(down: int, right: int) -> Column:
    """Select the pixels a tile contributes to a neighbour, given its offset from that neighbour."""
    if down == right == 0:
        return F.col("gray")
    row, col = (TILE_SIDE - 1 if offset < 0 else 0 for offset in (down, right))
    start = row * TILE_SIDE + col
    if down:
        return F.slice("gray", start + 1, 1 if right else TILE_SIDE)
    column_indices = sequence(lit(start), lit(TILE_SIDE**2 - 1), lit(TILE_SIDE))
    return transform(column_indices, lambda index: get("gray", index))


@arrow_slice_udf("array<float>")
def _edges_with_margin(parts: pa.Array) -> pa.Array:
    """Compute the Sobel magnitude of each tile padded with its halo.

    A missing neighbour leaves NaN in the halo, which marks the output pixels to set to 0.
    """
    padded = np.full((len(parts), TILE_SIDE + 2, TILE_SIDE + 2), np.nan)
    for (down, right), part in zip(_NEIGHBOURHOOD_OFFSETS, parts.flatten()):
        target = padded[:, _HALO_SLICES[down], _HALO_SLICES[right]]
        is_present = part.is_valid().to_numpy(zero_copy_only=False)
        target[is_present] = part.flatten().to_numpy().reshape(-1, *target.shape[1:])
    edges = np.array(
        [inner_sobel_magnitude(tile).ravel() for tile in padded], np.float32
    )
    return to_vectors(np.nan_to_num(edges, copy=False))


def _is_near_tap(axis_col: str, length: str, side: int) -> Column:
    """Check whether a sampled pixel lies in or directly next to the tile along one axis."""
    # It is enough to check the output pixel that samples closest to the tile's centre.
    centre = try_divide((F.col(axis_col) + 0.5) * TILE_SIDE * side, F.col(length))
    nearest = least(greatest(floor(centre), lit(0)), lit(side - 1))
    return _source_position(nearest, axis_col, length, side).between(-2, TILE_SIDE + 1)


def _source_position(target: Column, axis_col: str, length: str, side: int) -> Column:
    """Map an output pixel index to its source coordinate, relative to the tile's origin."""
    return (
        (target + 0.5) * F.col(length) / side - 0.5 - F.col(axis_col) * float(TILE_SIDE)
    )


def _interpolation_taps(axis_col: str, length: str, side: int) -> Column:
    """Return the ``target, source, weight`` interpolation taps inside the tile along one axis."""

    def build_taps(target: Column) -> Column:
        position = _source_position(target, axis_col, length, side)
        taps = [
            struct(
                target.alias("target"),
                source.alias("source"),
                (1 - F.abs(position - source)).alias("weight"),
            )
            for source in (floor(position), floor(position) + 1)
        ]
        return array(*taps)

    taps = flatten(transform(sequence(lit(0), lit(side - 1)), build_taps))
    tile_taps = F.filter(taps, lambda tap: tap["source"].between(0, TILE_SIDE - 1))
    return tile_taps.cast("array<struct<target:int, source:int, weight:double>>")
