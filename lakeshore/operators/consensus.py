"""One score per title from all rating agencies, corrected for how generous each is."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.session import checkpoint_root

#: A rating as a share of 100, or out of 100 or 10.
SCALED_RATING = r"\A([0-9]+(?:\.[0-9]+)?)(%|/100|/10)\z"


def out_of_100(value: Column) -> Column:
    """A rating text on a scale of 0 to 100; NULL where it isn't a rating."""
    number = F.regexp_extract(value, SCALED_RATING, 1).try_cast("double")
    scaled = F.when(F.regexp_extract(value, SCALED_RATING, 2) == "/10", number * 10).otherwise(number)
    return F.when(scaled.between(0, 100), scaled)


def consensus_scores(ratings: DataFrame) -> DataFrame:
    """title, ``sources`` (ratings that count) and ``score`` from rows of title, source and value.

    A rating is taken as the title's score plus the leaning of its source. Scores
    and leanings are those with the least squared error, where each leaning
    adds its own square. With the scores eliminated, the leanings solve one
    linear equation per source. A title and source should occur once together;
    rows without a source or a readable value are ignored.

    Only sums per pair of sources reach the driver, of which there are as many
    as the rating agencies, squared.
    """
    spark = ratings.sparkSession
    checkpoint_root(spark)
    counted = ratings.select("title", "source", out_of_100(F.col("value")).alias("value")).dropna(subset=["source", "value"])
    # A title's list is no longer than the number of agencies.
    titles = counted.groupBy("title").agg(F.collect_list(F.struct("source", "value")).alias("given"),
                                          F.avg("value").alias("mean")).checkpoint()
    one = titles.select("given", "mean", F.explode("given").alias("one"))
    sums = (one.select(F.col("one.source").alias("source"), (F.col("one.value") - F.col("mean")).alias("above"),
                       (1 / F.size("given")).alias("share"), F.explode("given.source").alias("other"))
            .groupBy("source", "other").agg(F.count("*").alias("n"), F.sum("share").alias("share"), F.sum("above").alias("above"))
            .collect())
    place = {source: i for i, source in enumerate(sorted({row["source"] for row in sums}))}
    equations, above = np.eye(len(place)), np.zeros(len(place))
    for row in sums:
        i, j = place[row["source"]], place[row["other"]]
        equations[i, j] -= row["share"]
        if i == j:
            equations[i, i] += row["n"]
            above[i] = row["above"]
    leanings = spark.createDataFrame(list(zip(place, np.linalg.solve(equations, above).tolist())), "source string, leaning double")
    return (titles.select("title", F.inline("given")).join(F.broadcast(leanings), "source")    # one row per agency
            .groupBy("title").agg(F.count("*").alias("sources"), F.avg(F.col("value") - F.col("leaning")).alias("score")))
