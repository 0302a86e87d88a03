"""Consensus scores against the dense least-squares solution."""

import re

import numpy as np
import pytest

from lakeshore.operators.consensus import consensus_scores
from lakeshore.plans import recommend


def solution(ratings):
    values = {}
    for title, source, value in ratings:
        found = re.fullmatch(r"([0-9]+(?:\.[0-9]+)?)(%|/100|/10)", value or "")
        scaled = found and float(found[1]) * (10 if found[2] == "/10" else 1)
        if source is not None and found and scaled <= 100:
            values[title, source] = scaled
    titles, sources = sorted({t for t, _ in values}), sorted({s for _, s in values})
    # One equation per rating, and one per source that draws its leaning to 0.
    left, right = np.zeros((len(values) + len(sources), len(titles) + len(sources))), np.zeros(len(values) + len(sources))
    for i, ((title, source), value) in enumerate(values.items()):
        left[i, titles.index(title)] = left[i, len(titles) + sources.index(source)] = 1
        right[i] = value
    for j in range(len(sources)):
        left[len(values) + j, len(titles) + j] = 1
    scores = np.linalg.lstsq(left, right, rcond=None)[0]
    return {title: (sum(t == title for t, _ in values), scores[i]) for i, title in enumerate(titles)}


def check(result, ratings):
    found = {r.title: (r.sources, r.score) for r in result.collect()}
    expected = solution(ratings)
    assert found.keys() == expected.keys()
    for title, (sources, score) in expected.items():
        assert found[title] == (sources, pytest.approx(score, rel=1e-6, abs=1e-6))


def test_made_up_ratings(spark):
    ratings = [("a", "x", "80%"), ("a", "y", "6.5/10"), ("b", "x", "90/100"), ("b", "z", "10/10"), ("c", "y", "0%"),
               ("d", "w", "55%"), ("e", "x", "N/A"), ("f", None, "70%"), ("g", "x", "101%"), ("h", "x", " 5%"),
               ("i", "x", "5%\n"), ("j", "x", None), ("k", "x", "5.%"), ("l", "x", "11/10"), ("a", "z", "7/10")]
    check(consensus_scores(spark.createDataFrame(ratings, "title string, source string, value string")), ratings)


def test_no_ratings(spark):
    assert consensus_scores(spark.createDataFrame([], "title string, source string, value string")).count() == 0


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_landed_ratings(spark, request, which):
    tables = request.getfixturevalue(which)
    ratings = [(r.title, r.source, r.value) for r in recommend.ratings_by_source(spark, tables).collect()]
    assert ratings
    check(recommend.consensus_scores(spark, tables), ratings)
