"""Prepare picture features, train a classifier and write predictions."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from driftlens import build_session, storage
from driftlens.constants import CLASS_COUNT
from driftlens.functions.features import DEFAULT_FEATURE_SET, FEATURE_SETS
from driftlens.jobs.chain import run_chain
from driftlens.jobs.predict import predict_from_settings
from driftlens.jobs.prepare import (
    class_list_path,
    prepare_test_csv,
    prepare_training_csv,
)
from driftlens.jobs.train import train_from_settings
from driftlens.learning.recipe import Recipe
from driftlens.operators import catalog
from driftlens.plans.index import all_queries
from driftlens.sources import folders
from driftlens.sources.class_list import read_class_list
from driftlens.sources.settings import load_settings
from driftlens.sources.tables import read_repartitioned, read_table

_DATA_HELP = "folder with train/<class>/*.jpg and test/*.jpg"
_TABLES_HELP = "folder with the input tables, each named <table>.parquet"


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("driftlens").setLevel(logging.INFO)
    options.command(options)


def ingest(options: argparse.Namespace) -> None:
    """Pack a folder of picture files into the tables image_files and train_listing."""
    files, listing = _load_image_tables(build_session(options.master), options)
    storage.write_table(files, storage.table_path(options.tables, "image_files"))
    storage.write_table(listing, storage.table_path(options.tables, "train_listing"))


def prepare(options: argparse.Namespace) -> None:
    """Write the training CSV, the test CSV and the class list."""
    spark = build_session(options.master)
    settings = load_settings(spark, options.settings)
    files, listing = _load_image_tables(spark, options)
    classes = catalog.list_classes(listing)
    prepare_training_csv(files, classes, settings.train_file, options.features)
    prepare_test_csv(files, settings.test_file, options.features)


def train(options: argparse.Namespace) -> None:
    """Train the convolutional network on the training CSV and save it."""
    spark = build_session(options.master)
    settings = load_settings(spark, options.settings)
    classes = CLASS_COUNT
    class_list = class_list_path(settings.train_file)
    if storage.exists(spark, class_list):
        classes = read_class_list(spark, class_list).count()
    if train_from_settings(
        spark, settings, _build_training_config(options), classes
    ).isEmpty():
        raise SystemExit(
            f"{settings.train_file} has no good line with a square picture"
        )


def predict(options: argparse.Namespace) -> None:
    """Score the test CSV with the saved model and write the submission."""
    spark = build_session(options.master)
    settings = load_settings(spark, options.settings)
    classes = read_class_list(
        spark, options.classes or class_list_path(settings.train_file)
    )
    predict_from_settings(spark, settings, catalog.class_names(classes))


def run(options: argparse.Namespace) -> None:
    """Prepare, train and predict, keeping the stages that an earlier call finished."""
    spark = build_session(options.master)
    settings = load_settings(spark, options.settings)
    for output in ("model_folder", "submission_folder"):
        settings.require_apart(spark, output, options.data or options.tables)
    files, listing = _load_image_tables(spark, options)
    run_chain(
        files,
        listing,
        options.settings,
        _build_training_config(options),
        options.features,
    )


def query(options: argparse.Namespace) -> None:
    """Run a ready-made query and store its result as a table in the output folder."""
    chosen = all_queries()[options.name]
    accepted = list(inspect.signature(chosen).parameters)[2:]
    parameters = dict(options.parameters)
    if unknown := parameters.keys() - accepted:
        raise SystemExit(f"{options.name} takes {accepted}, not {sorted(unknown)}")
    if "output" in accepted:
        parameters.setdefault("output", storage.join(options.output, options.name))
    result = chosen(build_session(options.master), options.tables, **parameters)
    storage.write_table(result, storage.table_path(options.output, options.name))


def queries(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, function in all_queries().items():
        print(f"{name:30}{inspect.getdoc(function).splitlines()[0]}")


def _load_image_tables(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    """The files and the listing of the training folder, from a data folder or from tables."""
    if options.data:
        listing = folders.list_training_folder(spark, options.data)
        return folders.read_picture_files(spark, options.data), listing
    listing = read_table(spark, options.tables, "train_listing")
    return read_repartitioned(spark, options.tables, "image_files"), listing


def _build_training_config(options: argparse.Namespace) -> Recipe:
    return Recipe(
        max_epochs=options.max_epochs,
        patience=options.patience,
        batch_size=options.batch_size,
        shards=options.shards,
    )


def _build_parser() -> argparse.ArgumentParser:
    settings = argparse.ArgumentParser(add_help=False)
    settings.add_argument(
        "--settings", required=True, help="the run's JSON settings file"
    )

    pictures = argparse.ArgumentParser(add_help=False)
    source = pictures.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help=_DATA_HELP)
    source.add_argument("--tables", help=_TABLES_HELP)
    pictures.add_argument(
        "--features",
        default=DEFAULT_FEATURE_SET,
        help=f"one of {', '.join(FEATURE_SETS)}, with any options, as in sobel:side=48",
    )

    recipe = argparse.ArgumentParser(add_help=False)
    for flag, default, meaning in (
        ("--max-epochs", Recipe.max_epochs, "the epoch limit"),
        ("--patience", Recipe.patience, "epochs to wait for a better holdout loss"),
        ("--batch-size", Recipe.batch_size, "pictures per step and shard"),
        ("--shards", Recipe.shards, "copies of the network that learn side by side"),
    ):
        recipe.add_argument(
            flag, type=int, default=default, help=f"{meaning} (default {default})"
        )

    parser = argparse.ArgumentParser(prog="driftlens", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        about = command.__doc__
        own = commands.add_parser(
            command.__name__, help=about, description=about, parents=parents
        )
        own.set_defaults(command=command)
        return own

    ingesting = add(ingest)
    ingesting.add_argument("--data", required=True, help=_DATA_HELP)
    ingesting.add_argument(
        "--tables", required=True, help="folder that receives both tables"
    )
    add(prepare, settings, pictures)
    add(train, settings, recipe)
    predicting = add(predict, settings)
    predicting.add_argument(
        "--classes", help="class list; by default the one that prepare wrote"
    )
    add(run, settings, pictures, recipe)
    querying = add(query)
    querying.add_argument(
        "name", choices=all_queries(), metavar="name", help="see 'queries'"
    )
    querying.add_argument("--tables", required=True, help=_TABLES_HELP)
    querying.add_argument(
        "--output", required=True, help="folder for all that the query writes"
    )
    querying.add_argument(
        "--parameters",
        type=json.loads,
        default={},
        help='as JSON, such as {"max_epochs": 50}',
    )
    add(queries)
    return parser
