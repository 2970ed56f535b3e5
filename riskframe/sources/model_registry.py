"""Published versions of the scoring model.

Each publication is a folder with complete terms and bins tables, earlier
versions included. It counts from the moment its empty marker file exists, which
is made last, in one step: a save that fails changes nothing for readers.
Publish from one job at a time.

Scoring jobs follow the registry that the session setting
``riskframe.model_registry`` names, and the model tables of their data folder
where it is not set or nothing is published yet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskframe.session import table_path, workspace
from riskframe.sources.model_tables import BINS_TABLE, TERMS_TABLE

REGISTRY_SETTING = "riskframe.model_registry"


def _files(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _markers(spark: SparkSession, registry: str) -> list[str]:
    """Names of all markers, oldest first: a running number and the name of the model's folder."""
    files, path = _files(spark, registry)
    folder = path(f"{registry}/published")
    return sorted(s.getPath().getName() for s in files.listStatus(folder)) if files.exists(folder) else []


def publish(spark: SparkSession, terms: DataFrame, bins: DataFrame, registry: str | None = None) -> str:
    """Save complete model tables and make them current; returns their folder.

    Without a registry, given or set, the tables go to a new one in the workspace.
    """
    registry = (registry or spark.conf.get(REGISTRY_SETTING, None) or workspace(spark, "registries", uuid.uuid4().hex)).rstrip("/")
    before, name = _markers(spark, registry), uuid.uuid4().hex
    folder = f"{registry}/models/{name}"
    terms.write.parquet(table_path(folder, TERMS_TABLE))
    bins.write.parquet(table_path(folder, BINS_TABLE))
    number = int(before[-1].split("-")[0]) + 1 if before else 1
    files, path = _files(spark, registry)
    if not files.createNewFile(path(f"{registry}/published/{number:09d}-{name}")):
        raise RuntimeError(f"model tables in {folder} could not be published")
    return folder


def model_folder(spark: SparkSession, data_dir: str) -> str:
    """Folder of the current model tables."""
    registry = spark.conf.get(REGISTRY_SETTING, None)
    markers = _markers(spark, registry.rstrip("/")) if registry else []
    return f"{registry.rstrip('/')}/models/{markers[-1].split('-')[1]}" if markers else data_dir
