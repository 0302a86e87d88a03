"""Landed API responses as files.

Responses written by a fetcher as JSON documents (one per line) are read
with a declared schema; the request each answers is taken from the file
name when the fetcher writes one file per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_json_payloads(spark: SparkSession, path: str | list[str], schema: str,
                       key_from_file: bool = True) -> DataFrame:
    """Scans landed JSON payloads with a declared schema (missing fields are
    NULL; malformed documents give a row of NULLs), adding ``request_key``
    from the file name (without its extension) when ``key_from_file``."""
    df = spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
    if key_from_file:
        df = df.withColumn("request_key", F.regexp_replace(F.col("_metadata.file_name"), r"\.[^.]*$", ""))
    return df
