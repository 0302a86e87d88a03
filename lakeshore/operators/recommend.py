"""Title recommendations from landed similarity and rating responses.

A request lists seed titles. Each seed expands (one hop) to the first
titles of its landed similarity list; a request's candidates are
de-duplicated at their first occurrence, rated from the landed movie
responses (each title's rating parsed once, then joined) and ranked by
rating, then title, both descending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions import payloads as P

# Titles taken from each seed's similarity list.
SIMILAR_PER_SEED = 5
# The rating agency whose score ranks titles.
RATING_SOURCE = "Rotten Tomatoes"


def extract_titles(current_similar: DataFrame) -> DataFrame:
    """``Similar.Results[].Name`` -> (seed, pos, title), in the provider's order."""
    parsed = P.parse_body(current_similar, P.SIMILAR_SCHEMA)
    return parsed.select(F.col("request_key").alias("seed"),
                         F.posexplode("payload.Similar.Results").alias("pos", "r")).select(
        "seed", "pos", F.col("r.Name").alias("title"))


def top_similar(edges: DataFrame, k: int = SIMILAR_PER_SEED) -> DataFrame:
    """The first ``k`` similar titles of each seed.

    Positions come from the list itself, so a filter on the position is the
    per-seed limit; no window or sort is needed.
    """
    return edges.filter(F.col("pos") < k)


def title_ratings(current_movie: DataFrame, source: str = RATING_SOURCE) -> DataFrame:
    """One rating per title: the last ``source`` rating as an integer, else 0."""
    parsed = P.parse_body(current_movie, P.MOVIE_SCHEMA)
    value = P.rating_by_source(F.col("payload.Ratings"), source)
    rating = F.when(F.coalesce(F.col("payload.Response"), F.lit("")) == "False", F.lit(0)).otherwise(
        P.percent_to_int(value))
    return parsed.select(F.col("request_key").alias("title"), rating.cast("int").alias("rating"))


def ratings_by_source(current_movie: DataFrame) -> DataFrame:
    """Every source's last value and entry count per title."""
    parsed = P.parse_body(current_movie, P.MOVIE_SCHEMA).filter(F.col("payload.Ratings").isNotNull())
    entries = parsed.select(F.col("request_key").alias("title"),
                            F.posexplode("payload.Ratings").alias("pos", "r"))
    return (entries.groupBy("title", F.col("r.Source").alias("source"))
            .agg(F.max_by(F.col("r.Value"), F.col("pos")).alias("value"),
                 F.count(F.lit(1)).alias("entries")))


def distinct_seeds(requests: DataFrame) -> DataFrame:
    """A seed repeated within a request counts once, at its lowest position."""
    return requests.groupBy("request_id", "seed").agg(F.min("seed_pos").alias("seed_pos"))


def expand_seeds(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Replaces each seed by its similar titles (exact text match)."""
    return seeds.join(edges, "seed", "inner").select("request_id", "seed_pos", "pos", "title")


def distinct_first_seen(candidates: DataFrame) -> DataFrame:
    """One row per request and title, at its first (seed_pos, pos)."""
    first = candidates.groupBy("request_id", "title").agg(
        F.min(F.struct("seed_pos", "pos")).alias("_first"))
    return first.select("request_id", "title", F.col("_first.seed_pos").alias("first_seed_pos"),
                        F.col("_first.pos").alias("first_pos"))


def attach_ratings(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Looks up each title's rating; an unrated title gets 0."""
    return (titles.join(ratings, "title", "left")
            .withColumn("rating", F.coalesce(F.col("rating"), F.lit(0)).cast("int")))


def rank_recommendations(rated: DataFrame) -> DataFrame:
    """Ranks each request's titles by rating, then title, both descending."""
    w = Window.partitionBy("request_id").orderBy(F.desc("rating"), F.desc("title"))
    return rated.withColumn("rank", F.row_number().over(w).cast("int"))


def recommend(requests: DataFrame, edges: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ranked recommendations for every request; no final limit."""
    candidates = expand_seeds(distinct_seeds(requests), top_similar(edges))
    ranked = rank_recommendations(attach_ratings(distinct_first_seen(candidates), ratings))
    return ranked.select("request_id", "rank", "title", "rating", "first_seed_pos", "first_pos")
