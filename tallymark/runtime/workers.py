"""Helpers that make this package importable on Python workers."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

_PACKAGE_PARENT = str(Path(__file__).resolve().parents[2])


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the source checkout to local workers' ``PYTHONPATH``. Use ``--py-files`` on a cluster."""
    if is_local(spark):
        environment = spark.sparkContext.environment
        existing_paths = filter(
            None, environment.get("PYTHONPATH", "").split(os.pathsep)
        )
        environment["PYTHONPATH"] = os.pathsep.join(
            dict.fromkeys([*existing_paths, _PACKAGE_PARENT])
        )
