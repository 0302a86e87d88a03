"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it reaches, ``component``, for all linked nodes.

    ``links`` has two columns of node ids. Large-star and small-star steps
    alternate until every link leads straight to the smallest node of its
    component; each round halves the distances at least. Links of one node are
    never gathered: the smallest is an aggregate that is joined back.
    """
    a, b = links.columns
    stars = staged(_ordered(links.select(F.col(a).alias("node"), F.col(b).alias("low"))))
    while True:
        both = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.least(F.min("low"), "node").alias("least"))
        large = _ordered(both.join(least, "node").where(F.col("low") > F.col("node"))
                         .select(F.col("low").alias("node"), F.col("least").alias("low")))
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("low")), F.struct(F.col("low").alias("node"), F.col("least").alias("low"))
        )).alias("link")).select("link.*")
        newer = staged(_ordered(small))
        if _fingerprint(newer) == _fingerprint(stars):
            break
        stars = newer
    ends = stars.select("node", F.col("low").alias("component"))
    return ends.unionByName(stars.select(F.col("low").alias("node"), F.col("low").alias("component"))).distinct()


def _ordered(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("node", "low").alias("node"), F.least("node", "low").alias("low")) \
        .where(F.col("node") != F.col("low")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low")), F.sum(F.xxhash64("low", "node") % 1000003)).first())
