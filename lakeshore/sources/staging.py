"""Staged copies that cut lineage before a table is overwritten.

Overwriting a table that the same plan still reads destroys it: the write
truncates the input before the job has read it. Writing the result to a
staging location first, and reading it back, makes the final overwrite read
only the staged copy.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``; no rows where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stage_parquet(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` to ``path`` (replacing it) and returns a scan of the copy."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def snapshot_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Copies a table to a lake location in ``fmt`` and loads it back."""
    df.write.format(fmt).mode("overwrite").save(path)
    return df.sparkSession.read.format(fmt).load(path)
