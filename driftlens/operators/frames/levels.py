"""Per-frame grey-level histograms, Otsu thresholding and histogram equalisation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
)

from driftlens import storage
from driftlens.constants import MAX_PIXEL_VALUE
from driftlens.functions.picture import make_image_struct
from driftlens.functions.thresholds import histogram
from driftlens.operators.frames.tiles import (
    TILE_KEY,
    TILE_SIDE,
    filter_valid_tiles,
    join_frame_stats,
)


def compute_level_histograms(tiles: DataFrame) -> DataFrame:
    """Return ``frame_id, level, pixels`` for all 256 levels, which bounds per-frame window size."""
    counts = histogram(make_image_struct(TILE_SIDE, TILE_SIDE))
    return (
        filter_valid_tiles(tiles)
        .select(*TILE_KEY, counts.alias("counts"))
        .distinct()
        .select("frame_id", posexplode("counts").alias("level", "pixels"))
        .groupBy("frame_id", "level")
        .agg(F.sum("pixels").alias("pixels"))
    )


def compute_otsu_thresholds(tiles: DataFrame) -> DataFrame:
    """Return each frame's Otsu threshold and the number of pixels above it.

    Between-class variance is compared in double precision. Ties resolve to the lowest level.
    """
    by_frame = Window.partitionBy("frame_id")
    cumulative = by_frame.orderBy("level")
    intensity = col("level") * col("pixels")
    dark_count = F.sum("pixels").over(cumulative)
    dark_sum = F.sum(intensity).over(cumulative)
    bright_count = F.sum("pixels").over(by_frame) - dark_count
    bright_sum = F.sum(intensity).over(by_frame) - dark_sum
    diff = (
        bright_sum.cast("double") * dark_count - dark_sum.cast("double") * bright_count
    )
    variance = coalesce(
        try_divide(diff * diff, dark_count.cast("double") * bright_count), lit(0.0)
    )
    candidate = struct(
        -variance, col("level").alias("threshold"), bright_count.alias("bright_pixels")
    )
    return (
        compute_level_histograms(tiles)
        .filter(col("pixels") > 0)
        .withColumn("split", candidate)
        .groupBy("frame_id")
        .agg(F.min("split").alias("best"))
        .select("frame_id", "best.threshold", "best.bright_pixels")
    )


def equalize_tiles(tiles: DataFrame) -> DataFrame:
    """Return ``shares`` for each valid tile: the frame's CDF at each pixel's grey level."""
    by_frame = Window.partitionBy("frame_id")
    cdf = F.sum("pixels").over(by_frame.orderBy("level")) / F.sum("pixels").over(
        by_frame
    )
    # The CDF is non-decreasing, so sorting its values puts them in level order.
    frame_cdfs = storage.checkpoint(
        compute_level_histograms(tiles)
        .withColumn("share", cdf.cast("float"))
        .groupBy("frame_id")
        .agg(sort_array(collect_list("share")).alias("curve"))
    )
    unique_tiles = filter_valid_tiles(tiles).dropDuplicates(TILE_KEY)
    tiles_with_cdf = join_frame_stats(
        unique_tiles, frame_cdfs, width=MAX_PIXEL_VALUE + 1
    )
    equalized = transform("gray", lambda level: get("curve", level))
    return tiles_with_cdf.select(*TILE_KEY, equalized.alias("shares"))
