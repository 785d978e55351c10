"""Queries that apply the model saved in ``network_weights``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, lit, posexplode, sqrt

from driftlens import storage
from driftlens.functions.features import feature_set
from driftlens.functions.picture import make_image_struct
from driftlens.functions.probabilities import likeliest_labels
from driftlens.functions.vectors import sum_of_squares
from driftlens.jobs.predict import predict_from_settings
from driftlens.learning.descent import mean_gradient
from driftlens.learning.model import load_model, unit_table
from driftlens.learning.scoring import Scorer
from driftlens.operators import catalog, metrics
from driftlens.plans.inputs import (
    read_classes,
    read_test_samples,
    read_training_samples,
    read_valid_pictures,
)
from driftlens.sources.settings import load_settings, write_settings


def predict_submission(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the submission CSV for the test lines and return one row per line and class."""
    output = output or storage.default_output_folder(spark, "prediction")
    settings_file = write_settings(
        spark, output, TEST_DATA_PATH=tables, MODEL_PATH=tables
    )
    names = catalog.class_names(read_classes(spark, tables))
    scored = predict_from_settings(spark, load_settings(spark, settings_file), names)
    class_probs = arrays_zip(lit(names), "probabilities")
    return scored.select(
        "line_id", "image", inline(class_probs).alias("class_name", "probability")
    )


def predict_rotation_average(spark: SparkSession, tables: str) -> DataFrame:
    """Average probabilities over the training rotations to reduce sensitivity to orientation."""
    mean_probs = Scorer.load(spark, tables).probabilities_over_turns("features")
    samples = read_test_samples(spark, tables)
    return samples.select("line_id", "image", mean_probs.alias("probabilities"))


def classify_images_top5(spark: SparkSession, tables: str, count: int = 5) -> DataFrame:
    """Predict the top ``count`` classes per decoded image, without an intermediate feature file."""
    scorer = Scorer.load(spark, tables)
    probabilities = scorer.probabilities(
        feature_set(scorer.features).compute(make_image_struct())
    )
    top_predictions = posexplode(likeliest_labels(probabilities, count)).alias(
        "place", "guess"
    )
    ranked = (
        read_valid_pictures(spark, tables)
        .select("image_id", top_predictions)
        .select("image_id", (col("place") + 1).alias("class_rank"), "guess.*")
    )
    predictions = catalog.with_class_name(
        ranked, read_classes(spark, tables), name="predicted_class"
    )
    return predictions.select(
        "image_id", "class_rank", "predicted_class", "probability"
    )


def conv_pool_maps(spark: SparkSession, tables: str) -> DataFrame:
    """Return the last convolution block's 128 feature maps of 7x7 for each test image."""
    feature_maps = _compute_layer_outputs(spark, tables, "conv3").drop("image")
    return feature_maps.withColumnsRenamed({"values": "maps", "norm": "maps_norm"})


def network_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Return each test image's 1024-dimensional embedding, the input to the output layer."""
    embeddings = _compute_layer_outputs(spark, tables, "hidden5")
    return embeddings.withColumnsRenamed(
        {"values": "embedding", "norm": "embedding_norm"}
    )


def saved_network_log_loss(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the model's mean log loss on the training lines, per label and overall (label -1)."""
    probabilities = Scorer.load(spark, tables).probabilities("features")
    scored = read_training_samples(spark, tables).withColumn(
        "probabilities", probabilities
    )
    return metrics.compute_log_loss_by_label(scored)


def network_gradient(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the gradient of the mean loss in the weights' layout and return its norm per unit.

    A norm of 0 indicates a dead unit that no training sample activates.
    """
    output = output or storage.default_output_folder(spark, "gradient")
    model = load_model(spark, tables)
    gradient = mean_gradient(read_training_samples(spark, tables), model)
    units = unit_table(spark, model.network, gradient)
    gradient_df = storage.materialize(units, storage.table_path(output, "gradient"))
    norm = sqrt(sum_of_squares(col("weights")) + col("bias") * col("bias"))
    return gradient_df.select("layer", "unit_no", norm.alias("gradient_norm"))


def _compute_layer_outputs(spark: SparkSession, tables: str, layer: str) -> DataFrame:
    activations = Scorer.load(spark, tables).activations("features", layer)
    samples = read_test_samples(spark, tables).withColumn("output", activations)
    return samples.select("line_id", "image", "output.*")
