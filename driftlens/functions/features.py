"""Feature sets that map an image column to a fixed-length ``array<float>`` column."""

import inspect
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    flatten,
    lit,
    transform,
    when,
    xxhash64,
    zip_with,
)

from driftlens.constants import IMAGE_SIZE, MAX_PIXEL_VALUE
from driftlens.functions import keypoints, morphology, segmentation, texture, thinning
from driftlens.functions.filters import (
    denoise,
    edge_strength,
    gradient_magnitude,
    local_entropy,
)
from driftlens.functions.patches import sample_patch_corners, extract_patch_pixels
from driftlens.functions.regions import count_components
from driftlens.functions.resample import resize, whole_levels
from driftlens.functions.steps import (
    Step,
    fuse_steps,
    concat_as_vector,
    image_udf,
    vector,
)
from driftlens.functions.thresholds import (
    above_local_mean,
    above_mean,
    above_otsu,
    below_mean,
    equalize,
)
from driftlens.functions.vectors import pad_vector

# Disc radii for the morphological openings whose areas end the combined feature vector.
GRANULOMETRY_RADII = (4, 8, 12, 16, 20, 24)


class ResizedImage(NamedTuple):
    """An image and its resized copy, so that fused feature sets can share one resize."""

    original: Step
    small: Step


ImageSource = Column | Step | ResizedImage


def resized(image: ImageSource, side: int = IMAGE_SIZE) -> Column:
    """Return the resized image's intensities, normalized to [0, 1]."""
    return vector(_get_resized_image(image, side), MAX_PIXEL_VALUE)


def edges(image: Column, side: int = IMAGE_SIZE) -> Column:
    """Compute Sobel edge strength, then resize. The classifier is trained on these features."""
    return vector(resize(edge_strength(image), side))


def binary(image: ImageSource, side: int = IMAGE_SIZE) -> Column:
    """Binarize the resized image, with 1 for pixels above the mean intensity."""
    return vector(above_mean(_get_resized_image(image, side)))


def equalized(image: ImageSource, side: int = IMAGE_SIZE) -> Column:
    """Equalize the resized image's histogram, mapping each pixel to its empirical CDF value."""
    return vector(equalize(whole_levels(_get_resized_image(image, side))), side * side)


def equalized_binary(image: ImageSource, side: int = IMAGE_SIZE) -> Column:
    """Binarize the equalized image, with 1 for pixels above its mean."""
    return vector(above_mean(equalize(whole_levels(_get_resized_image(image, side)))))


def adaptive(image: Column, side: int = IMAGE_SIZE, block_size: int = 20) -> Column:
    """Return the resized adaptive-threshold mask: pixels not clearly below their local mean."""
    return vector(resize(above_local_mean(image, block_size), side))


def denoised_otsu(image: Column, side: int = IMAGE_SIZE) -> Column:
    """Return the resized mask of pixels above the denoised image's Otsu threshold."""
    return vector(resize(_denoised_background_mask(image), side))


def entropy(image: ImageSource, side: int = IMAGE_SIZE, radius: int = 5) -> Column:
    """Measure texture as the local entropy around each pixel of the resized image."""
    return vector(local_entropy(whole_levels(_get_resized_image(image, side)), radius))


def skeleton(image: ImageSource, side: int = IMAGE_SIZE) -> Column:
    """Skeletonize the dark regions of the resized image."""
    return vector(thinning.skeleton(below_mean(_get_resized_image(image, side))))


def medial_axis(image: ImageSource, side: int = IMAGE_SIZE) -> Column:
    """Return the distance to black along the medial axis of the resized image's non-zero pixels."""
    return vector(thinning.medial_axis(_get_resized_image(image, side)))


def dark_medial_axis(image: ImageSource, side: int = IMAGE_SIZE) -> Column:
    """Return the half-width of the resized image's dark regions along their medial axis."""
    return vector(thinning.medial_axis(below_mean(_get_resized_image(image, side))))


def combined(
    image: ImageSource,
    side: int = IMAGE_SIZE,
    radii: Sequence[int] = GRANULOMETRY_RADII,
) -> Column:
    """Concatenate gradients, max and min intensity, bright component count and granulometry."""
    if isinstance(image, Column):
        return fuse_steps(image, partial(combined, side=side, radii=radii))
    original = image.original if isinstance(image, ResizedImage) else image
    resized_image = _get_resized_image(image, side)
    return concat_as_vector(
        vector(gradient_magnitude(resized_image), MAX_PIXEL_VALUE),
        _extreme_levels(original),
        count_components(above_mean(original), diagonal=False),
        morphology.opened_areas(resized_image, radii),
    )


def hog(image: ImageSource, side: int = IMAGE_SIZE, **layout: int) -> Column:
    """Compute HOG features of the resized image; ``layout`` sets ``orientations`` and ``cell``."""
    return texture.oriented_gradients(
        _get_resized_image(image, side), MAX_PIXEL_VALUE, **layout
    )


def hog_equalized(image: Column, side: int = IMAGE_SIZE, **layout: int) -> Column:
    """Compute HOG features after histogram equalization and mean thresholding."""
    return texture.oriented_gradients(
        resize(above_mean(equalize(image)), side), **layout
    )


def hog_adaptive(
    image: Column, side: int = IMAGE_SIZE, block_size: int = 10, **layout: int
) -> Column:
    """Compute HOG features after adaptive thresholding."""
    return texture.oriented_gradients(
        resize(above_local_mean(image, block_size), side), **layout
    )


def hog_otsu(image: Column, side: int = IMAGE_SIZE, **layout: int) -> Column:
    """Compute HOG features after denoising and Otsu thresholding."""
    return texture.oriented_gradients(
        resize(_denoised_background_mask(image), side), **layout
    )


def haralick(image: Column) -> Column:
    """Compute 13 Haralick features in each of four directions, or zeros if one has no pairs."""
    by_direction = transform(
        texture.pair_distributions(image),
        lambda pairs: array(
            *[
                coalesce(feature, lit(0.0))
                for feature in texture.haralick_features(pairs)
            ]
        ),
    )
    return flatten(by_direction).cast("array<float>")


def patches(image: Column, size: int = 8, count: int = 10, seed: int = 0) -> Column:
    """Concatenate the intensities of random patches, zero-padding for patches that do not fit.

    Sampling depends only on the seed and the pixels, so identical images give identical vectors.
    """

    def sample_patches(img: Column, pixel_hash: Column) -> Column:
        pixels, width = img["pixels"], img["width"]
        corners = sample_patch_corners(
            pixel_hash, img["height"], width, size, count, seed
        )
        patch_pixels = transform(
            corners, lambda corner: extract_patch_pixels(pixels, width, corner, size)
        )
        levels = coalesce(flatten(patch_pixels), array())
        return when(img.isNotNull(), pad_vector(levels, count * size * size))

    # The image may come from a Python UDF, which Spark allows as an input to a higher-order
    # function but not inside its lambda.
    return zip_with(array(image), array(xxhash64(image["pixels"])), sample_patches)[0]


def keypoint_coordinates(image: Column, count: int = 10) -> Column:
    """Return the row and column of the strongest keypoints across eight scales, padded with -1."""
    return keypoints.flatten_coordinates(
        keypoints.multiscale_keypoints(image, count), count, "float"
    )


def spectral_segments(
    image: ImageSource, side: int = IMAGE_SIZE, clusters: int = 2
) -> Column:
    """Return the segment label of each pixel of the resized image, or -1 for black pixels."""
    return vector(
        segmentation.spectral_segments(_get_resized_image(image, side), clusters)
    )


def _get_resized_image(image: ImageSource, side: int) -> Column:
    return image.small if isinstance(image, ResizedImage) else resize(image, side)


@image_udf("array<float>")
def _extreme_levels(levels: np.ndarray) -> np.ndarray:
    return np.array([levels.max(), levels.min()])


def _denoised_background_mask(image: Column) -> Column:
    return above_otsu(whole_levels(denoise(image)))


def _pixel_count(side: int = IMAGE_SIZE, **_: int) -> int:
    return side * side


def _combined_length(side: int = IMAGE_SIZE) -> int:
    return side * side + 3 + len(GRANULOMETRY_RADII)


def _hog_length(
    side: int = IMAGE_SIZE,
    orientations: int = texture.ORIENTATIONS,
    cell: int = texture.CELL,
    **_: int,
) -> int:
    return (side // cell) ** 2 * orientations


class FeatureSet(NamedTuple):
    """A feature function and its metadata.

    ``measure`` returns the vector length for the given options. ``shares_resize`` marks functions
    that accept a ``ResizedImage``. ``needs_column`` marks those that also use built-in Spark
    functions and so cannot be fused with ``fuse_steps``.
    """

    compute: Callable[..., Column]
    measure: Callable[..., int] = _pixel_count
    shares_resize: bool = False
    needs_column: bool = False

    @property
    def length(self) -> int:
        return self.measure()


DEFAULT_FEATURE_SET = "sobel"
FEATURE_SETS = {
    "resize": FeatureSet(resized, shares_resize=True),
    "sobel": FeatureSet(edges),
    "binary": FeatureSet(binary, shares_resize=True),
    "equalize": FeatureSet(equalized, shares_resize=True),
    "equalize_binary": FeatureSet(equalized_binary, shares_resize=True),
    "adaptive": FeatureSet(adaptive),
    "denoised_otsu": FeatureSet(denoised_otsu),
    "entropy": FeatureSet(entropy, shares_resize=True),
    "skeleton": FeatureSet(skeleton, shares_resize=True),
    "medial_axis": FeatureSet(medial_axis, shares_resize=True),
    "dark_medial_axis": FeatureSet(dark_medial_axis, shares_resize=True),
    "spectral_segments": FeatureSet(spectral_segments, shares_resize=True),
    "multi": FeatureSet(combined, _combined_length, shares_resize=True),
    "hog": FeatureSet(hog, _hog_length, shares_resize=True),
    "hog_equalized": FeatureSet(hog_equalized, _hog_length),
    "hog_adaptive": FeatureSet(hog_adaptive, _hog_length),
    "hog_otsu": FeatureSet(hog_otsu, _hog_length),
    "haralick": FeatureSet(haralick, lambda: 4 * 13, needs_column=True),
    "patches": FeatureSet(
        patches, lambda size=8, count=10, seed=0: count * size * size, needs_column=True
    ),
    "multiscale_keypoints": FeatureSet(
        keypoint_coordinates, lambda count=10: 2 * count, needs_column=True
    ),
}


def feature_set(spec: str) -> FeatureSet:
    """Look up a feature set by name. Integer options may follow, as in ``hog:side=32,cell=8``."""
    name, _, raw_options = spec.partition(":")
    if name not in FEATURE_SETS:
        raise ValueError(
            f"unknown feature set {name!r}; choose from {', '.join(FEATURE_SETS)}"
        )
    base_set = FEATURE_SETS[name]
    if not raw_options:
        return base_set
    try:
        options = {
            key: int(value)
            for key, value in (option.split("=") for option in raw_options.split(","))
        }
        inspect.signature(base_set.compute).bind(None, **options)
    except (TypeError, ValueError) as error:
        raise ValueError(
            f"{raw_options!r} are no options of the feature set {name!r}"
        ) from error
    compute_fn = partial(base_set.compute, **options)
    length_fn = partial(base_set.measure, **options)
    return FeatureSet(compute_fn, length_fn, needs_column=base_set.needs_column)
