import pytest
from pyspark.sql import functions as F

from lakeshore.plans import recommend
from oracle import assert_same

CASES = [
    (recommend.similar_edges, recommend.SIMILAR_EDGES_SQL),
    (recommend.title_ratings, recommend.TITLE_RATINGS_SQL),
    (recommend.recommend_titles, recommend.RECOMMENDATIONS_SQL),
    (recommend.top10, recommend.TOP10_RECOMMENDATIONS_SQL),
    (recommend.missing_lookups, recommend.MISSING_LOOKUPS_SQL),
    (recommend.title_popularity, recommend.TITLE_POPULARITY_SQL),
    (recommend.ratings_by_source, recommend.RATINGS_BY_SOURCE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same(query(spark, tables), tables, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_heavy_hitters_meet_their_bounds(spark, request, which):
    tables = request.getfixturevalue(which)
    rec = recommend.recommend_titles(spark, tables)
    n = rec.select("request_id").distinct().count()
    exact = {r[0]: r[1] for r in rec.groupBy("title").agg(F.countDistinct("request_id")).collect()}
    got = {r[0]: r[1] for r in recommend.title_frequency_approx(spark, tables).collect()}
    for title, count in exact.items():
        if count >= 0.005 * n:
            assert title in got
        if count < 0.0025 * n:
            assert title not in got
    for title, est in got.items():
        assert abs(est - exact[title]) <= 0.001 * n


def test_recommendations_have_no_repeats_and_few_per_seed(spark, sf001):
    rec = recommend.recommend_titles(spark, sf001)
    assert rec.groupBy("request_id", "title").count().filter("count > 1").count() == 0
    edges = recommend.similar_edges(spark, sf001)
    assert edges.groupBy("seed").count().filter("count > 5").count() == 0


def test_learned_similarity_against_brute_force(spark):
    # Made-up requests and similarity lists for the test.
    import json
    import os
    import tempfile
    from collections import defaultdict

    d = tempfile.mkdtemp(prefix="lakeshore-rec-")
    lists = {"A": ["B", "C", "A"], "B": ["C"], "C": ["A", "D"]}
    rows = []
    for i, (seed, titles) in enumerate(lists.items()):
        body = json.dumps({"Similar": {"Info": [], "Results": [{"Name": t, "Type": "movie"} for t in titles]}})
        rows.append((i, "similar", seed, "2026-01-01 00:00:00", 200, body))
    spark.createDataFrame(rows, "response_id BIGINT, api STRING, request_key STRING, fetched_at STRING, "
                                "http_status INT, body STRING") \
        .withColumn("fetched_at", F.to_timestamp("fetched_at")).write.parquet(os.path.join(d, "api_responses.parquet"))
    reqs = [(1, 0, "A"), (1, 1, "B"), (2, 0, "B"), (2, 1, "C"), (2, 2, "C")]
    spark.createDataFrame(reqs, "request_id BIGINT, seed_pos INT, seed STRING") \
        .write.parquet(os.path.join(d, "rec_requests.parquet"))
    got = {(r["title"], r["similar_title"]): r["score"] for r in recommend.learned_similarity(spark, d).collect()}

    direct = {(s, t): 1.0 / (p + 1) for s, ts in lists.items() for p, t in enumerate(ts) if t != s}
    seeds = defaultdict(dict)
    for rid, pos, seed in reqs:
        seeds[rid].setdefault(seed, pos)
    co = defaultdict(int)
    holding = defaultdict(int)
    for rid, m in seeds.items():
        order = sorted(m, key=lambda s: (m[s], s))
        for s in order:
            holding[s] += 1
        for a, b in zip(order, order[1:]):
            co[(a, b)] += 1
            co[(b, a)] += 1
    hop = defaultdict(float)
    for (a, m), w1 in direct.items():
        for (m2, c), w2 in direct.items():
            if m2 == m and a != c:
                hop[(a, c)] += w1 * w2
    want = {}
    for k in set(direct) | set(co) | set(hop):
        want[k] = direct.get(k, 0.0) + 0.5 * co.get(k, 0) / holding.get(k[0], 1) + 0.25 * hop.get(k, 0.0)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k])
