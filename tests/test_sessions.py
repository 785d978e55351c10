"""Tests for externally created Spark sessions and executors without the package installed."""

import os
import subprocess
import sys
from pathlib import Path

import driftlens
from driftlens import attach
from driftlens.plans import runs

SEQUENTIAL_SESSIONS_SCRIPT = """
import sys
from pyspark.sql import SparkSession

library, tables = sys.argv[1:]
sys.path.append(library)
from driftlens.plans import files, frames, pictures

both = [frames.frame_edges, files.decode_images]
for queries in ([pictures.features_sobel, *both], both):
    spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", False).getOrCreate()
    for query in queries:
        assert query(spark, tables).collect()
    spark.stop()
"""


def test_package_is_shipped_to_executors_in_every_session(tiny_tables, tmp_path):
    package_root = Path(driftlens.__file__).parents[1]
    command = [
        sys.executable,
        "-c",
        SEQUENTIAL_SESSIONS_SCRIPT,
        package_root,
        tiny_tables,
    ]
    env = os.environ | {"PYTHONPATH": ""}
    subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=300)


def test_attach_preserves_user_config(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    session = spark.newSession()
    session.conf.set(key, "7")
    assert attach(session).conf.get(key) == "7"


def test_query_does_not_modify_session_config(spark, tiny_tables):
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert runs.epoch_schedule(session, tiny_tables).count() > 0
    assert session.conf.getAll == original_conf
