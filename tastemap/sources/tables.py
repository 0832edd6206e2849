"""Read the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemap.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the declared schema of ``name``.

    Columns are matched by name, so the column order in the files does not matter, and
    only the columns a query uses are read (Parquet column pruning).
    """
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_dataset(spark: SparkSession, path_glob: str, name: str) -> DataFrame:
    """Scan a Parquet dataset by path or glob with the declared schema of ``name``."""
    return spark.read.schema(TABLES[name]).parquet(path_glob)
