"""Queries over ``frame_tiles``, which stores images too large for one row as tiles."""

from pyspark.sql import DataFrame, SparkSession

from driftlens.operators.frames.edges import edge_features, edges_across_seams
from driftlens.operators.frames.levels import equalize_tiles, compute_otsu_thresholds
from driftlens.operators.frames.objects import find_dark_objects
from driftlens.sources.tables import read_table


def frame_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Compute edge magnitude per tile, matching a Sobel filter over the whole frame."""
    return edges_across_seams(read_table(spark, tables, "frame_tiles"))


def frame_features_sobel(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the default 64x64 edge features of each frame as input for the classifier."""
    return edge_features(read_table(spark, tables, "frame_tiles"))


def frame_regions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the area and bounding box of each dark object, including those spanning tiles."""
    return find_dark_objects(read_table(spark, tables, "frame_tiles"))


def frame_otsu_threshold(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each frame's global Otsu threshold between foreground and background."""
    return compute_otsu_thresholds(read_table(spark, tables, "frame_tiles"))


def frame_equalize(spark: SparkSession, tables: str) -> DataFrame:
    """Equalise each tile using its whole frame's histogram to avoid tile boundary artefacts."""
    return equalize_tiles(read_table(spark, tables, "frame_tiles"))
