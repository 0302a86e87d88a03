"""Reading the input tables of a warehouse folder.

Each table is one Parquet dataset named ``<folder>/<name>.parquet``. Reads
are lazy, so Catalyst pushes filters and column pruning into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
