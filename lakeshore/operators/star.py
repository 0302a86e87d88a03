"""Dimensions with lasting surrogate keys, and facts that refer to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def new_members(lines: DataFrame, value: str, known: DataFrame) -> DataFrame:
    """Members of a dimension (key, value) that ``lines`` has and ``known`` lacks.

    They are numbered without gaps after the known ones, in the order in which
    they first arrive: by source_file, then line_no. NULL is no member. Only
    the number of new members per file is summed up in one task.
    """
    last = known.agg(F.coalesce(F.max("key"), F.lit(0)).alias("last"))
    first = (lines.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("value"))
             .agg(F.min(F.struct("source_file", "line_no")).alias("first"))
             .join(known.select("value"), "value", "left_anti").select("value", "first.*"))
    earlier = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (first.groupBy("source_file").agg(F.count("*").alias("n"))
               .select("source_file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    within = F.row_number().over(Window.partitionBy("source_file").orderBy("line_no"))
    return (first.withColumn("nth", within).join(offsets, "source_file").crossJoin(F.broadcast(last))    # one row
            .select((F.col("last") + F.col("before") + F.col("nth")).alias("key"), "value"))


def with_key(facts: DataFrame, value: str, members: DataFrame, key: str) -> DataFrame:
    """``facts`` with the key of their ``value`` in place of it; 0 for NULL."""
    named = members.select(F.col("value").alias(value), F.col("key").alias(key))
    return facts.join(named, value, "left").withColumn(
        key, F.when(F.col(value).isNull(), F.lit(0)).otherwise(F.col(key)).cast("bigint")).drop(value)
