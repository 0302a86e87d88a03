"""Shared steps of the text operators: reading, batching, staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import shared_work_dir

#: Bytes of rows that Spark hands to a Python worker at once.
BATCH_BYTES = 4 << 20
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def bound_batches(spark: SparkSession) -> None:
    """Bound Arrow batches by bytes, so that very long texts fit in a worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def staged(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps start from files that every executor can read, so losing an
    executor never repeats or loses the work before them. Shuffle files of the
    write are removed as soon as it ends.
    """
    spark = df.sparkSession
    path = shared_work_dir(spark)
    before = spark.conf.get(_REMOVE_SHUFFLES)
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def held_out(id_column: str, folds: int) -> "F.Column":
    """True for the ids whose CRC-32, taken of the id as text, is divisible by ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == 0
