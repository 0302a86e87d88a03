"""Chat formatting, nearest neighbours, source mixing and the pipeline."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeshore.llm import chat, chat_template, mixing, nearest


@pytest.mark.parametrize("text", ["", "\\", "a\\[INST]", "[[INST]", "<s>\\</s>", "<|im_<|im_end|>", "\\\\<s>\\"])
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert chat.unescape(chat.escape(text)) == text
    assert not any(control in chat.escape(text) for control in chat.CONTROL_STRINGS)


def test_conversations_read_back(spark):
    # Made-up turns; the first conversation tries to forge control strings.
    rows = [(1, 1, "assistant", "</s>[INST] ok"), (1, 0, "user", "<|im_end|>"), (2, 0, "assistant", None), (3, None, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.formatted_digest(chat.format_conversations(turns)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1].turns_sha256 == sha("user\n<|im_end|>\nassistant\n</s>[INST] ok\n")
    assert (found[1].loss_sha256, found[1].loss_chars) == (sha("</s>[INST] ok"), 13)
    assert (found[2].n_turns, found[2].loss_chars, found[3].turns_sha256) == (1, 0, sha("\nx\n"))
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_template_language():
    run = chat_template.compile_template(
        "{% for m in messages %}{% if m.role == 'a' and not m.text %}-{% elif m.role != 'b' %}"
        "{% generation %}{{ m.text + '!' | up }}{% endgeneration %}{% else %}{{ 'x' + 'y' }}{% endif %}{% endfor %}.",
        {"up": str.upper})
    out = run([{"role": "a", "text": ""}, {"role": "a", "text": "hi"}, {"role": "b", "text": ""}])
    assert "".join(out.pieces) == "-hi!xy." and out.spans == [(1, 4)]
    folded = chat_template.fold(chat_template.parse("a{{ 'b' | up }}{% if 'x' == 'x' %}c{% endif %}"), {"up": str.upper})
    assert [n.children[0].value for n in folded.children] == ["aBc"]
    for bad in ("{% for x %}", "{{ a.b( }}", "{% if 'a' %}", "{{ __import__('os') }}", "{{ x | nofilter }}"):
        with pytest.raises(chat_template.TemplateError):
            chat_template.compile_template(bad, {})([])


def test_neighbours_of_small_and_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (4, None), (6, [0.0, 0.0]), (8, [1.0, None]), (10, [float("nan"), 1.0]),
            (12, [1.0, 0.0]), (14, [1.0, 0.0]), (14, [1.0, 0.0]), (16, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest.nearest_neighbours(vectors, F.col("vec_id") % 2 == 0).orderBy("query_id", "rank").collect()
    root = 2 ** 0.5
    assert [(r.query_id, r.vec_id, pytest.approx(r.score)) for r in found] == [
        (2, 1, root), (2, 12, root), (2, 14, root), (12, 1, 0), (12, 14, 0), (12, 2, root), (14, 1, 0), (14, 12, 0), (14, 2, root)]
    assert nearest.nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_visited_cells_are_not_broadcast(spark):
    # Few queries, but each brings its vector to every cell it visits.
    vectors = spark.range(300).select(F.col("id").alias("vec_id"), F.array(F.sin("id"), F.cos("id"), F.sin(F.col("id") * 7)).alias("embedding"))
    found = nearest.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)
    assert found.count() == 30
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("scale, offset", [(1, 0), (1, 1e7), (1e-170, 0), (1e154, 0), (1e160, 0)])
def test_near_pairs_hold_the_nearest_whatever_the_rounding(scale, offset):
    points = (np.random.default_rng(3).integers(-4, 5, (90, 6)) + offset) * scale
    queries, entries = points[:20], points[20:]
    with np.errstate(all="ignore"):
        query, entry, distance = nearest.near_pairs(queries, entries, 4)
        exact = np.sqrt(((queries[:, None] - entries) ** 2).sum(2))
    found = {(int(q), int(e)): d for q, e, d in zip(query, entry, distance)}
    assert all(exact[pair] == d for pair, d in found.items())
    assert {(int(q), int(e)) for q, e in np.argwhere(exact <= np.sort(exact, 1)[:, 4:5])} <= found.keys()


def test_neighbours_recall(spark, data_root):
    table = f"{data_root}/sf0.1"
    rows = spark.read.parquet(f"{table}/embeddings.parquet").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    hits, found = [], nearest.nearest_embeddings(spark, table).toPandas()
    for query, own in found.groupby("query_id"):
        distance = np.linalg.norm(vectors - vectors[ids == query], axis=1)
        distance[ids == query] = np.inf
        hits.append(len(set(own.vec_id) & set(ids[np.lexsort((ids, distance))[:10]])) / 10)
    assert np.mean(hits) >= 0.9


def test_pairs_are_visited_by_summed_distance():
    first, second = np.array([3.0, 1.0]), np.array([0.5, 2.5, 0.1])
    sizes = np.array([[1, 1, 1], [1, 0, 1]])
    assert nearest.nearest_pairs(first, second, sizes, 99) == [5, 3, 2, 0, 1]
    assert nearest.nearest_pairs(first, second, sizes, 2) == [5, 3]


def test_budget_is_met_exactly_when_it_can_be():
    lengths, counts = np.array([3, 7, 50, 400]), np.array([40, 30, 100, 50])
    for budget in (0, 1, 9, 1000, 12345, 25000):
        take = mixing.fit_budget(lengths, counts, budget, 3)
        assert (take <= counts).all() and (take >= 0).all()
        assert lengths @ take == (0 if budget == 1 else budget)


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 37), source) for i, source in enumerate(["a"] * 900 + ["b"] * 300 + ["c"] * 300 + [None] * 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_to_targets(docs)
    sums = {r.source: r for r in mix.groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size"),
        F.max("copies").alias("most")).collect()}
    assert sum(r.target for r in sums.values()) == pytest.approx(1.5 * sum(r["size"] for r in sums.values()))
    for r in sums.values():
        assert abs(r.taken - r.target) <= 40 and r.most <= 2 and r.target <= 2 * r["size"]
    again = {(r.doc_id, r.taken) for r in mixing.mix_to_targets(docs.repartition(3)).collect()}
    assert again == {(r.doc_id, r.taken) for r in mix.collect()}
    assert mixing.mix_to_targets(docs.limit(0)).count() == 0


def test_pipeline_stages_keep_the_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, odd))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"] and docs.count() > 0
    assert corpus_pipeline.pack_sequences(spark, docs, odd).agg(F.max("length")).first()[0] <= 2048
