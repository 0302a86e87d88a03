"""Link authority against the solution of its linear system."""

import numpy as np
import pytest

from lakeshore.operators.authority import link_authority
from lakeshore.plans import recommend


def solution(links, nodes=()):
    links = {(a, b) for a, b in links if a is not None and b is not None and a != b}
    names = sorted({x for link in links for x in link} | set(nodes))
    place, n = {name: i for i, name in enumerate(names)}, len(names)
    passed = np.zeros((n, n))
    for a, b in links:
        passed[place[b], place[a]] = 1
    leaving = passed.sum(0)
    passed = np.where(leaving, passed / np.where(leaving, leaving, 1), 1 / n)
    scores = np.linalg.solve(np.eye(n) - .85 * passed, np.full(n, .15 / n))
    return {name: (sum(b == name for _, b in links), scores[i]) for name, i in place.items()}


def assert_solved(found, expected):
    found = {row[0]: (row[1], row[2]) for row in found.collect()}
    assert found.keys() == expected.keys()
    for name, (linked_from, score) in expected.items():
        assert found[name] == (linked_from, pytest.approx(score, rel=1e-3)), name
    assert sum(score for _, score in found.values()) == pytest.approx(1, rel=1e-3)


@pytest.mark.parametrize("links", [
    [("a", "b"), ("b", "a"), ("c", "d"), ("c", "d"), ("d", None), ("e", "e"), (None, "f")],
    [(str(i), "hub") for i in range(60)] + [("hub", "end")],
    [("a", "b"), ("b", "c"), ("c", "a"), ("d", "a"), ("c", "b")],
], ids=["odd", "hub", "closed"])
def test_scores_solve_the_system(spark, links):
    nodes = {x for link in links for x in link if x is not None}
    assert_solved(link_authority(spark.createDataFrame(links, "a string, b string")), solution(links, nodes))


def test_no_links(spark):
    none = spark.createDataFrame([], "a string, b string")
    assert link_authority(none).count() == 0
    alone = link_authority(none, spark.createDataFrame([("x",), ("y",), (None,)], "n string"))
    assert sorted(map(tuple, alone.collect())) == [("x", 0, .5), ("y", 0, .5)]


def test_titles_without_critic_score_are_ranked(spark, odd):
    edges = recommend.similar_edges(spark, odd).collect()
    titles = {x for row in edges for x in (row.seed, row.title) if x is not None}
    expected = solution([(row.seed, row.title) for row in edges], titles)
    assert_solved(recommend.title_authority(spark, odd), expected)
    unrated = recommend.unrated_by_authority(spark, odd).collect()
    wanted = {(r.request_id, r.title) for r in recommend.recommend_titles(spark, odd).where("rating = 0 AND title IS NOT NULL").collect()}
    assert {(r.request_id, r.title) for r in unrated} == wanted and len(unrated) == len(wanted)
    by_request = {}
    for row in sorted(unrated, key=lambda r: (r.request_id, r.rank)):
        by_request.setdefault(row.request_id, []).append(row.score)
    assert all(scores == sorted(scores, reverse=True) for scores in by_request.values())
