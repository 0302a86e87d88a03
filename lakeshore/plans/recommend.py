"""Recommendation jobs and reports from landed similarity and movie responses.

Functions take a session and the folder holding ``api_responses`` and
``rec_requests`` and return lazy DataFrames.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions import payloads as P
from lakeshore.operators import recommend as O
from lakeshore.operators import consensus
from lakeshore.operators.authority import link_authority
from lakeshore.session import checkpoint_root
from lakeshore.sources.tables import read_table

# Weights of the evidence combined into a learned similarity score.
PROVIDER_WEIGHT = 1.0
CO_REQUEST_WEIGHT = 0.5
TWO_HOP_WEIGHT = 0.25
#: Items that Spark's frequent-items sketch can track.
MOST_TRACKED_TITLES = 1_000_000


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_responses")


def similar_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five similar titles of each seed, from current responses."""
    current = P.current_responses(_responses(spark, tables_dir), "similar")
    return O.top_similar(O.extract_titles(current)).select("seed", "pos", "title")


def title_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One critic score per title from the current movie responses."""
    return O.title_ratings(P.current_responses(_responses(spark, tables_dir), "movie"))


def ratings_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating source's last value and entry count per title."""
    return O.ratings_by_source(P.current_responses(_responses(spark, tables_dir), "movie"))


def consensus_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One score per title from all its ratings, corrected for each source's leaning."""
    return consensus.consensus_scores(ratings_by_source(spark, tables_dir))


def recommend_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked recommendations for every request."""
    requests = read_table(spark, tables_dir, "rec_requests")
    return O.recommend(requests, similar_edges(spark, tables_dir), title_ratings(spark, tables_dir))


def top10(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-ranked recommendations of each request."""
    return recommend_titles(spark, tables_dir).filter(F.col("rank") <= k).select(
        "request_id", "rank", "title", "rating")


def missing_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookups the recommendations need that have no usable landed response.

    Needed: the similarity list of every distinct seed, and the movie record
    of every title reachable from those seeds. ``responses`` counts the
    landed rows of any status for the lookup (0 if never fetched).
    """
    responses = P.with_usable(_responses(spark, tables_dir))
    seeds = read_table(spark, tables_dir, "rec_requests").select("seed").distinct()
    reachable = similar_edges(spark, tables_dir).join(seeds, "seed", "left_semi").select("title").distinct()
    needed = (seeds.select(F.lit("similar").alias("api"), F.col("seed").alias("request_key"))
              .unionByName(reachable.select(F.lit("movie").alias("api"),
                                            F.col("title").alias("request_key"))))
    landed = (responses.filter(F.col("api").isin("similar", "movie"))
              .groupBy("api", "request_key")
              .agg(F.count(F.lit(1)).alias("responses"), F.max("usable").alias("_usable")))
    return (needed.join(landed, ["api", "request_key"], "left")
            .filter(~F.coalesce(F.col("_usable"), F.lit(False)))
            .select("api", "request_key", F.coalesce(F.col("responses"), F.lit(0)).alias("responses")))


def title_popularity(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` titles recommended to the most requests.

    Titles are distinct within a request, so the request count per title is
    a plain count; the top ``k`` is taken with a distributed top-k
    (``orderBy().limit()``) and only those rows are numbered.
    """
    rec = recommend_titles(spark, tables_dir)
    per_title = rec.groupBy("title").agg(F.count(F.lit(1)).alias("requests"),
                                         F.avg("rank").alias("mean_rank"))
    top = per_title.orderBy(F.desc("requests"), F.asc("title")).limit(k)
    w = Window.orderBy(F.desc("requests"), F.asc("title"))
    return top.select(F.row_number().over(w).cast("int").alias("popularity_rank"),
                      "title", "requests", "mean_rank")


def title_frequency_approx(spark: SparkSession, tables_dir: str, share: float = 0.005) -> DataFrame:
    """Titles recommended to at least ``share`` of all requests.

    Candidates come from Spark's frequent-items sketch (``approx_top_k``). It
    tracks as many titles as the number of titles per request calls for, so
    that every title at the target share is a candidate; more than the sketch
    can track is an error. Each candidate's request count is then computed
    exactly over the recommendations, keeping those at the target share.
    """
    # Three passes read the recommendations: stage them once in the shared
    # checkpoint folder instead of rebuilding them each time.
    checkpoint_root(spark)
    rec = recommend_titles(spark, tables_dir).select("request_id", "title").checkpoint()
    totals = rec.agg(F.countDistinct("request_id").alias("n"), F.count(F.lit(1)).alias("p")).first()
    n, p = totals["n"], totals["p"]
    if not p:
        return spark.createDataFrame([], "title STRING, est_requests BIGINT")
    # At most this many titles can reach half the target share.
    most = math.ceil(2 * p / (share * n))
    if 4 * most > MOST_TRACKED_TITLES:
        raise ValueError(f"{p / n:.0f} titles per request are too many for a share of {share}")
    candidates = rec.agg(F.expr(f"approx_top_k(title, {most}, {4 * most})").alias("top")).first()["top"]
    cand = spark.createDataFrame([(c["item"],) for c in candidates], "title STRING")
    counts = (rec.join(F.broadcast(cand), "title", "left_semi").groupBy("title")
              .agg(F.count(F.lit(1)).alias("est_requests")))
    return counts.filter(F.col("est_requests") >= F.lit(share * n))


def title_authority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every title's standing in the whole similarity network.

    A title is worth more the more titles list it as similar, and the more
    those are worth themselves. Titles without a critic score have one too.
    """
    edges = similar_edges(spark, tables_dir)
    return link_authority(edges.select("seed", "title")).select(F.col("node").alias("title"), "linked_from", "score")


def unrated_by_authority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommended titles that have no critic score, ranked within each request by their authority.

    Ranked by critic score alone, these titles tie at the end of the list.
    """
    unrated = recommend_titles(spark, tables_dir).where("rating = 0").select("request_id", "title")
    order = Window.partitionBy("request_id").orderBy(F.desc("score"), F.asc("title"))
    return (unrated.join(title_authority(spark, tables_dir), "title")
            .select("request_id", F.row_number().over(order).alias("rank"), "title", "linked_from", "score"))


def learned_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title-to-title similarity learned from requests and landed lists.

    Three kinds of evidence, each linear in the input:

    * provider: the seed's landed list, weighted 1/(position + 1);
    * co-requested: seeds of the same request, as a share of the requests
      holding the first title, in both directions;
    * two-hop: a -> m -> c through the provider lists (bounded fan-out of
      five per title), the product of both edge weights.

    ``score`` combines them with fixed weights; ``rank`` orders each title's
    neighbours by score (then neighbour title).
    """
    edges = similar_edges(spark, tables_dir).filter(
        F.col("title").isNotNull() & (F.col("title") != F.col("seed")))
    direct = (edges.groupBy(F.col("seed").alias("title"), F.col("title").alias("similar_title"))
              .agg(F.max(1.0 / (F.col("pos") + 1)).alias("provider_weight")))

    requests = O.distinct_seeds(read_table(spark, tables_dir, "rec_requests"))
    # A request holds a handful of seeds, typed by one user.
    pairs = (requests.select("request_id", F.col("seed").alias("title"))
             .join(requests.select("request_id", F.col("seed").alias("similar_title")), "request_id")
             .where(F.col("title") != F.col("similar_title")))
    holding = requests.groupBy(F.col("seed").alias("title")).agg(
        F.countDistinct("request_id").alias("_holding"))
    co = (pairs.groupBy("title", "similar_title").agg(F.count(F.lit(1)).alias("co_requests"))
          .join(holding, "title", "left")
          .withColumn("co_share", F.col("co_requests") / F.col("_holding")).drop("_holding"))

    first = direct.select(F.col("title"), F.col("similar_title").alias("_mid"),
                          F.col("provider_weight").alias("_w1"))
    second = direct.select(F.col("title").alias("_mid"), F.col("similar_title"),
                           F.col("provider_weight").alias("_w2"))
    two_hop = (first.join(second, "_mid").filter(F.col("title") != F.col("similar_title"))
               .groupBy("title", "similar_title")
               .agg(F.sum(F.col("_w1") * F.col("_w2")).alias("two_hop_weight")))

    combined = (direct.join(co, ["title", "similar_title"], "full")
                .join(two_hop, ["title", "similar_title"], "full")
                .select("title", "similar_title",
                        F.coalesce("provider_weight", F.lit(0.0)).alias("provider_weight"),
                        F.coalesce("co_requests", F.lit(0)).cast("bigint").alias("co_requests"),
                        F.coalesce("co_share", F.lit(0.0)).alias("co_share"),
                        F.coalesce("two_hop_weight", F.lit(0.0)).alias("two_hop_weight")))
    score = (PROVIDER_WEIGHT * F.col("provider_weight") + CO_REQUEST_WEIGHT * F.col("co_share")
             + TWO_HOP_WEIGHT * F.col("two_hop_weight"))
    rank_w = Window.partitionBy("title").orderBy(F.desc("score"), F.asc("similar_title"))
    return (combined.withColumn("score", score)
            .withColumn("rank", F.row_number().over(rank_w).cast("int")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views by name)
# ---------------------------------------------------------------------------

CURRENT_RESPONSES_CTE = """
usable AS (
  SELECT * FROM api_responses
  WHERE http_status = 200
    AND CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
             THEN coalesce(list_contains(json_keys(body),
                  CASE api WHEN 'similar' THEN 'Similar' WHEN 'movie' THEN 'Response'
                           WHEN 'states' THEN 'states' WHEN 'districts' THEN 'districts'
                           WHEN 'sessions' THEN 'sessions' END), false)
             ELSE false END),
current_responses AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY api, request_key
                                 ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM usable) WHERE rn = 1),
edges AS (
  SELECT seed, CAST(pos AS INTEGER) AS pos, e.Name AS title FROM (
    SELECT request_key AS seed, unnest(r) AS e, generate_subscripts(r, 1) - 1 AS pos FROM (
      SELECT request_key,
             from_json(body -> 'Similar' -> 'Results', '[{"Name":"VARCHAR","Type":"VARCHAR"}]') AS r
      FROM current_responses WHERE api = 'similar'))
  WHERE pos < 5),
movies AS (
  SELECT request_key AS title,
         from_json(body, '{"Response":"VARCHAR","Ratings":[{"Source":"VARCHAR","Value":"VARCHAR"}]}') AS m
  FROM current_responses WHERE api = 'movie'),
ratings AS (
  SELECT title,
         CASE WHEN coalesce(m.Response, '') = 'False' THEN 0
              ELSE coalesce(TRY_CAST(left(v, length(v) - 1) AS INTEGER), 0) END AS rating
  FROM (SELECT title, m,
               list_filter(m.Ratings, lambda x: x.Source = 'Rotten Tomatoes')[-1].Value AS v
        FROM movies))"""

SIMILAR_EDGES_SQL = "WITH " + CURRENT_RESPONSES_CTE + """
SELECT seed, pos, title FROM edges
"""

TITLE_RATINGS_SQL = "WITH " + CURRENT_RESPONSES_CTE + """
SELECT title, CAST(rating AS INTEGER) AS rating FROM ratings
"""

RANKED_RECOMMENDATIONS_CTE = CURRENT_RESPONSES_CTE + """,
seeds AS (SELECT request_id, seed, min(seed_pos) AS seed_pos FROM rec_requests GROUP BY request_id, seed),
candidates AS (
  SELECT s.request_id, s.seed_pos, e.pos, e.title FROM seeds s JOIN edges e ON e.seed = s.seed),
firsts AS (
  SELECT request_id, title, arg_min(seed_pos, (seed_pos, pos)) AS first_seed_pos,
         arg_min(pos, (seed_pos, pos)) AS first_pos
  FROM candidates GROUP BY request_id, title),
ranked AS (
  SELECT f.request_id, f.title, CAST(coalesce(r.rating, 0) AS INTEGER) AS rating,
         f.first_seed_pos, f.first_pos,
         CAST(row_number() OVER (PARTITION BY f.request_id
                                 ORDER BY coalesce(r.rating, 0) DESC, f.title DESC) AS INTEGER) AS rank
  FROM firsts f LEFT JOIN ratings r ON r.title = f.title)"""

RECOMMENDATIONS_SQL = "WITH " + RANKED_RECOMMENDATIONS_CTE + """
SELECT request_id, rank, title, rating, first_seed_pos, first_pos FROM ranked
"""

TOP10_RECOMMENDATIONS_SQL = "WITH " + RANKED_RECOMMENDATIONS_CTE + """
SELECT request_id, rank, title, rating FROM ranked WHERE rank <= 10
"""

MISSING_LOOKUPS_SQL = "WITH " + CURRENT_RESPONSES_CTE + """,
needed AS (
  SELECT DISTINCT 'similar' AS api, seed AS request_key FROM rec_requests
  UNION
  SELECT DISTINCT 'movie', e.title FROM edges e WHERE e.seed IN (SELECT seed FROM rec_requests)),
landed AS (
  SELECT api, request_key, count(*) AS responses FROM api_responses GROUP BY api, request_key),
ok AS (SELECT DISTINCT api, request_key FROM usable)
SELECT n.api, n.request_key, coalesce(l.responses, 0) AS responses
FROM needed n LEFT JOIN landed l USING (api, request_key)
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.api = n.api AND ok.request_key = n.request_key)
"""

TITLE_POPULARITY_SQL = "WITH " + RANKED_RECOMMENDATIONS_CTE + """
SELECT CAST(popularity_rank AS INTEGER) AS popularity_rank, title, requests, mean_rank FROM (
  SELECT title, count(DISTINCT request_id) AS requests, avg(rank) AS mean_rank,
         row_number() OVER (ORDER BY count(DISTINCT request_id) DESC, title ASC) AS popularity_rank
  FROM ranked GROUP BY title)
WHERE popularity_rank <= 100
"""

RATINGS_BY_SOURCE_SQL = "WITH " + CURRENT_RESPONSES_CTE + """
SELECT title, e.Source AS source, arg_max(e.Value, pos) AS value, count(*) AS entries FROM (
  SELECT title, unnest(m.Ratings) AS e, generate_subscripts(m.Ratings, 1) AS pos
  FROM movies WHERE m.Ratings IS NOT NULL)
GROUP BY title, e.Source
"""
