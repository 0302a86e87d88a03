"""Naming frames and querying them with SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run ``query`` with each keyword frame available under its name.

    Uses Spark's parameterised ``spark.sql(query, **frames)`` form, which
    binds frames as ``{name}`` placeholders without registering global
    temporary views that could clash between concurrent jobs.
    """
    return spark.sql(query, **frames)
