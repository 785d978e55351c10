"""Feature extraction and measurement queries over the decoded images in ``gray_images``.

Invalid images are skipped. Per-image queries need a scan and one Arrow exchange, but no shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, explode, inline, posexplode

from driftlens import storage
from driftlens.functions import (
    features,
    keypoints,
    morphology,
    regions,
    segmentation,
    texture,
)
from driftlens.functions.filters import denoise
from driftlens.functions.graph import affinities
from driftlens.functions.patches import sample_patch_corners, extract_patch_pixels
from driftlens.functions.picture import is_valid_image, make_image_struct
from driftlens.functions.resample import resize
from driftlens.functions.steps import Step, fuse_steps, combine_as_struct, vector
from driftlens.functions.thresholds import (
    above_mean,
    foreground,
    level_summary,
    otsu_split,
)
from driftlens.functions.vectors import total
from driftlens.jobs.compare import compare_sets
from driftlens.jobs.feature_store import read_feature_sets, write_feature_sets
from driftlens.operators import profiles
from driftlens.plans.inputs import read_valid_pictures
from driftlens.sources.tables import read_repartitioned, read_table


def features_resize(spark: SparkSession, tables: str) -> DataFrame:
    """Resize each image to 64x64, with intensities normalised to [0, 1]."""
    return _select_feature_vectors(spark, tables, features.resized(make_image_struct()))


def features_sobel(spark: SparkSession, tables: str) -> DataFrame:
    """The default features: edge strength, resized to 64x64.

    Edges keep the outline and inner structure of an organism, and drop the ground's brightness.
    """
    return _select_feature_vectors(spark, tables, features.edges(make_image_struct()))


def features_binary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a 64x64 background mask that is 1 where the resized image exceeds its mean."""
    return _select_feature_vectors(spark, tables, features.binary(make_image_struct()))


def features_equalize(spark: SparkSession, tables: str) -> DataFrame:
    """Apply histogram equalisation to the resized image to normalise exposure."""
    return _select_feature_vectors(
        spark, tables, features.equalized(make_image_struct())
    )


def features_equalize_binary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a 64x64 mask that is 1 where the equalised image exceeds its mean."""
    return _select_feature_vectors(
        spark, tables, features.equalized_binary(make_image_struct())
    )


def features_adaptive(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a resized background mask by adaptive thresholding, which is robust to shading."""
    return _select_feature_vectors(
        spark, tables, features.adaptive(make_image_struct())
    )


def features_denoised_otsu(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a resized background mask by Otsu thresholding after denoising."""
    return _select_feature_vectors(
        spark, tables, features.denoised_otsu(make_image_struct())
    )


def features_entropy(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the local entropy, in bits, within a five-pixel radius of each resized pixel."""
    return _select_feature_vectors(spark, tables, features.entropy(make_image_struct()))


def features_multi(spark: SparkSession, tables: str) -> DataFrame:
    """Concatenate 4096 gradients, intensity extrema, bright components and six opened areas."""
    return _select_feature_vectors(
        spark, tables, features.combined(make_image_struct())
    )


def features_skeleton(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the one-pixel-wide skeleton of the resized image's dark foreground."""
    return _select_feature_vectors(
        spark, tables, features.skeleton(make_image_struct())
    )


def features_medial_axis(spark: SparkSession, tables: str) -> DataFrame:
    """Compute medial axis distances for both the non-black area and the dark foreground."""
    medial_axes = _branches(
        features=features.medial_axis, dark_features=features.dark_medial_axis
    )
    return _fields(spark, tables, medial_axes)


def features_spectral_segments(
    spark: SparkSession, tables: str, clusters: int = 2
) -> DataFrame:
    """Segment the resized image by spectral clustering of its pixel graph; black pixels get -1."""
    return _select_feature_vectors(
        spark,
        tables,
        features.spectral_segments(make_image_struct(), clusters=clusters),
    )


def hog_descriptor(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a histogram of oriented gradients (HOG): 11 bins in each of 16x16 cells."""
    return _select_feature_vectors(spark, tables, features.hog(make_image_struct()))


def features_hog_equalized(spark: SparkSession, tables: str) -> DataFrame:
    """Compute HOG features of the exposure-invariant outline obtained by equalisation."""
    return _select_feature_vectors(
        spark, tables, features.hog_equalized(make_image_struct())
    )


def features_hog_adaptive(spark: SparkSession, tables: str) -> DataFrame:
    """Compute HOG features of the outline obtained by adaptive thresholding."""
    return _select_feature_vectors(
        spark, tables, features.hog_adaptive(make_image_struct())
    )


def features_hog_otsu(spark: SparkSession, tables: str) -> DataFrame:
    """Compute HOG features of the outline obtained by Otsu thresholding after denoising."""
    return _select_feature_vectors(
        spark, tables, features.hog_otsu(make_image_struct())
    )


def features_haralick(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the 13 Haralick texture features, with one row per image and direction.

    Features are null for any direction in which the image is too thin to have adjacent pixels.
    """
    directions = posexplode(texture.pair_distributions(make_image_struct())).alias(
        "direction", "pairs"
    )
    pairs_df = read_valid_pictures(spark, tables).select("image_id", directions)
    return pairs_df.select(
        "image_id", "direction", *texture.haralick_features(col("pairs"))
    )


def features_haralick_vector(spark: SparkSession, tables: str) -> DataFrame:
    """Concatenate the Haralick features of all four directions into a 52-value training vector."""
    return _select_feature_vectors(
        spark, tables, features.haralick(make_image_struct())
    )


def cooccurrence_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count grey-level co-occurrences over eight intensity bins, per image and direction."""
    counts = inline(texture.cooccurrences(make_image_struct()))
    return read_valid_pictures(spark, tables).select("image_id", counts)


def features_patches(
    spark: SparkSession, tables: str, size: int = 8, count: int = 10, seed: int = 0
) -> DataFrame:
    """Extract random square patches from each image, deterministically for a given seed."""
    images = read_valid_pictures(spark, tables)
    width = col("width")
    corners = sample_patch_corners(
        col("image_id"), col("height"), width, size, count, seed
    )
    # Extracting after the explode stays in codegen, which is twice as fast as a lambda.
    corners_df = images.select("*", posexplode(corners).alias("patch_no", "corner"))
    pixels = extract_patch_pixels(col("gray"), width, col("corner"), size)
    return corners_df.select("image_id", "patch_no", "corner.*", pixels.alias("pixels"))


def features_patch_vector(
    spark: SparkSession, tables: str, size: int = 8, count: int = 10, seed: int = 0
) -> DataFrame:
    """Concatenate random patches of each image into a fixed-length training vector."""
    return _select_feature_vectors(
        spark, tables, features.patches(make_image_struct(), size, count, seed)
    )


def corner_keypoints(spark: SparkSession, tables: str, count: int = 10) -> DataFrame:
    """Count Harris corners and return the row and column of the strongest, padded with -1."""
    corners_df = _fields(spark, tables, keypoints.corners(make_image_struct(), count))
    coordinates = keypoints.flatten_coordinates(col("strongest"), count, "int")
    return corners_df.select("image_id", "corners", coordinates.alias("keypoints"))


def features_multiscale_keypoints(
    spark: SparkSession, tables: str, count: int = 10
) -> DataFrame:
    """Return coordinates, scales and angles of the strongest keypoints across eight scales."""
    keypoints_df = read_valid_pictures(spark, tables).select(
        "image_id",
        keypoints.multiscale_keypoints(make_image_struct(), count).alias("points"),
    )
    return keypoints_df.select(
        "image_id",
        keypoints.flatten_coordinates(col("points"), count, "float").alias("features"),
        col("points.scale").alias("scales"),
        col("points.angle").alias("angles"),
    )


def image_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute intensity range, mean and stddev, and pixel counts below, at and above the mean."""
    stats_df = read_valid_pictures(spark, tables).select(
        "image_id",
        array_min("gray").alias("min_level"),
        array_max("gray").alias("max_level"),
        level_summary(make_image_struct()).alias("levels"),
    )
    return stats_df.select("image_id", "min_level", "max_level", "levels.*")


def otsu_threshold(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the Otsu threshold that best separates each image's dark and bright pixels."""
    return _fields(spark, tables, otsu_split(make_image_struct()))


def bilateral_denoise(spark: SparkSession, tables: str) -> DataFrame:
    """Denoise each image with an edge-preserving bilateral filter."""
    denoised = vector(denoise(make_image_struct())).alias("denoised")
    return read_valid_pictures(spark, tables).select(
        "image_id", "height", "width", denoised
    )


def component_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count bright (4-connected) and dark (8-connected) components in each image."""
    counts = _branches(
        bright_components=lambda image: regions.count_components(
            above_mean(image), diagonal=False
        ),
        dark_components=lambda image: regions.count_components(
            foreground(image), diagonal=True
        ),
    )
    return _fields(spark, tables, counts)


def dilate_foreground(spark: SparkSession, tables: str) -> DataFrame:
    """Dilate the foreground with a 4x4 kernel to reconnect detached limbs to their body."""
    masks = _branches(
        foreground_pixels=lambda image: morphology.mask_area(foreground(image)),
        grown=lambda image: morphology.counted_mask(
            morphology.dilate(foreground(image))
        ),
    )
    return _fields(spark, tables, masks).select(
        "image_id", "foreground_pixels", "grown.*"
    )


def open_foreground(spark: SparkSession, tables: str, radius: int = 4) -> DataFrame:
    """Apply morphological opening with a disc, keeping bodies and removing specks and limbs."""
    opened = morphology.open_with_disc(foreground(make_image_struct()), radius)
    return _fields(spark, tables, morphology.counted_mask(opened))


def granulometry(spark: SparkSession, tables: str) -> DataFrame:
    """Profile thickness as the foreground area after opening with discs of radius 1, 3, 5, etc."""
    areas = posexplode(morphology.opened_areas(foreground(make_image_struct()))).alias(
        "step", "area"
    )
    areas_df = read_valid_pictures(spark, tables).select("image_id", areas)
    return areas_df.select("image_id", (2 * col("step") + 1).alias("radius"), "area")


def distance_map(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the foreground's distance transform; null for an image with no background."""
    return _fields(
        spark, tables, morphology.distance_summary(foreground(make_image_struct()))
    )


def label_regions(spark: SparkSession, tables: str) -> DataFrame:
    """Build a label map of the foreground regions, merging fragments a few pixels apart."""
    label_maps = _fields(
        spark, tables, regions.region_map(foreground(make_image_struct()))
    )
    return label_maps.select(
        "image_id",
        array_max("pixels").alias("regions"),
        col("pixels").alias("label_map"),
    )


def region_properties(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per foreground region with its area, hole-filled area and axis lengths."""
    images = read_valid_pictures(spark, tables)
    regions_df = images.select(
        "image_id",
        explode(regions.measure_dark_regions(make_image_struct())).alias("region"),
    )
    major, minor = regions.axis_lengths(col("region"))
    return regions_df.select(
        "image_id",
        "region.region_no",
        "region.area",
        "region.filled_area",
        major.alias("major_axis"),
        minor.alias("minor_axis"),
    )


def largest_region(spark: SparkSession, tables: str) -> DataFrame:
    """Return area and bounding box of the largest region by filled area, taken as the organism."""
    fields = (
        "region_no",
        "area",
        "filled_area",
        "min_row",
        "min_col",
        "max_row",
        "max_col",
    )
    return _select_main_objects(spark, tables).select(
        "image_id", *[f"main.{name}" for name in fields]
    )


def axis_ratio(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the organism's minor-to-major axis ratio: 0 for a line, 1 for a disc."""
    ratio = regions.elongation_ratio(col("main"))
    return _select_main_objects(spark, tables).select("image_id", ratio.alias("ratio"))


def pixel_graph_affinity(spark: SparkSession, tables: str) -> DataFrame:
    """Compute affinities between adjacent resized pixels, the graph used for segmentation."""
    return _fields(spark, tables, affinities(resize(make_image_struct())))


def graph_diffusion_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Segment each image into dark (0) and bright (1) after diffusion over the pixel graph."""
    segments_df = _fields(
        spark, tables, segmentation.diffusion_segments(resize(make_image_struct()))
    )
    return segments_df.select("image_id", col("pixels").alias("segments"))


def class_mean_image(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean 64x64 image of each class, with intensities in [0, 1]."""
    return profiles.class_prototypes(read_valid_pictures(spark, tables))


def class_shape_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise organism elongation, area and fragment count per class."""
    return profiles.class_shapes(read_valid_pictures(spark, tables))


def image_size_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute side length quantiles per class and overall (``*``) to gauge loss from resizing."""
    return profiles.size_quantiles(
        read_table(spark, tables, "gray_images").filter(is_valid_image())
    )


def build_feature_sets(
    spark: SparkSession,
    tables: str,
    names: Sequence[str] = ("resize", "sobel", "equalize", "multi", "hog_equalized"),
    output: str | None = None,
) -> DataFrame:
    """Write the named feature sets in a single scan; return each vector's length, sum and maximum.

    Each set can be read or overwritten independently. Unknown names are rejected up front.
    """
    output = output or storage.default_output_folder(spark, "feature-sets")
    write_feature_sets(read_repartitioned(spark, tables, "gray_images"), names, output)
    return read_feature_sets(spark, output, names).select(
        "image_id",
        "feature_set",
        "class_name",
        F.size("features").alias("n_features"),
        total(col("features")).alias("feature_sum"),
        array_max("features").cast("double").alias("feature_max"),
    )


def compare_feature_sets(
    spark: SparkSession,
    tables: str,
    names: Sequence[str] = ("resize", "sobel", "hog"),
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Train one linear model per feature set and return its holdout log loss and accuracy.

    ``baseline_log_loss`` is the loss from predicting the class priors, which a set should beat.
    """
    output = output or storage.default_output_folder(spark, "feature-comparison")
    return compare_sets(
        read_repartitioned(spark, tables, "gray_images"), names, output, seed
    )


def _select_feature_vectors(
    spark: SparkSession, tables: str, values: Column
) -> DataFrame:
    return read_valid_pictures(spark, tables).select(
        "image_id", values.alias("features")
    )


def _fields(spark: SparkSession, tables: str, struct: Column) -> DataFrame:
    """Evaluate a struct column for each image and return its fields alongside ``image_id``."""
    struct_df = read_valid_pictures(spark, tables).select(
        "image_id", struct.alias("measured")
    )
    return struct_df.select("image_id", "measured.*")


def _branches(**transforms: Callable[[Step], Step]) -> Column:
    """Build a struct column with one field per named image transform."""
    return fuse_steps(
        make_image_struct(),
        lambda image: combine_as_struct(
            {name: fn(image) for name, fn in transforms.items()}
        ),
    )


def _select_main_objects(spark: SparkSession, tables: str) -> DataFrame:
    main_region = regions.largest(regions.measure_dark_regions(make_image_struct()))
    return read_valid_pictures(spark, tables).select(
        "image_id", main_region.alias("main")
    )
