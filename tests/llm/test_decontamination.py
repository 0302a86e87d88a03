"""Benchmark passages in texts, against a window-by-window search. All texts are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from lakeshore.llm import decontamination
from lakeshore.llm.suffix_automaton import SuffixAutomaton

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window=10):
    words, hit, named = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        size = min(window, len(own))
        runs = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in runs:
                hit.update(range(i, i + size))
                named.add(str(item))
    return len(words), sorted(hit), sorted(named)


def made_up(seed, n_docs, n_items):
    pick = random.Random(seed)
    word = lambda: pick.choice(["a", "B", "the", "é", "Straße", "7", "x9", "cat", "dog", "run"])
    space = lambda: pick.choice([" ", " ", "\n", ", ", "-", "_", "  "])
    sentence = lambda n: "".join(word() + space() for _ in range(n))
    items = [(i, sentence(pick.choice([1, 2, 4, 9, 10, 11, 30]) + (i > 3) * 5)) for i in range(n_items)]
    docs = []
    for i in range(n_docs):
        parts = [sentence(pick.randrange(15))]
        for _ in range(pick.randrange(3)):
            text = pick.choice(items)[1]
            parts += [text[pick.randrange(len(text)) * pick.randrange(2):].upper() if i % 3 else text, sentence(pick.randrange(9))]
        docs.append((i, "".join(parts)))
    return docs, items


@pytest.mark.parametrize("automaton_words", [200_000, 25])
def test_hits_and_items_equal_brute_force(spark, texts, automaton_words):
    docs, items = made_up(3, 150, 12)
    items.append((50, "cat" if automaton_words == 25 else "cat dog"))
    docs += [(900, None), (901, ""), (902, "?!"), (903, items[-1][1] * 3000), (903, items[-1][1] * 3000)]
    table = spark.createDataFrame([(i, t, 1) for i, t in items + [(77, None), (78, ".")]], "item_id long, text string, doc_id int")
    found = decontamination.remove_benchmark_passages(texts(docs).coalesce(2), table, automaton_words=automaton_words).collect()
    assert sorted(r.doc_id for r in found) == sorted(i for i, _ in docs)
    whole = dict(docs)
    for row in found:
        n_words, hit, named = brute_force(whole[row.doc_id], items)
        assert (row.n_words, row.n_hit, row["items"]) == (n_words, len(hit), named)
        assert [i for span in row.hits for i in range(span["first"], span["last"])] == hit
        gone = set(hit)
        kept = [word for i, word in enumerate(words_of(whole[row.doc_id])) if i not in gone]
        assert words_of(row.text) == kept and (row.text is None) == (whole[row.doc_id] is None)
        assert hit or row.text == whole[row.doc_id]


def test_empty_tables(spark, texts):
    items = spark.createDataFrame([(1, "one two"), (None, "three")], "item_id long, text string")
    assert decontamination.remove_benchmark_passages(texts([]), items).count() == 0
    kept = decontamination.remove_benchmark_passages(texts([(1, "One two, three four")]), items.limit(0)).first()
    assert (kept.text, kept.n_words, kept.n_hit, kept["items"]) == ("One two, three four", 4, 0, [])
    cut = decontamination.remove_benchmark_passages(texts([(1, "One two, three four")]), items).first()
    assert (cut.text, cut.n_hit, cut["items"]) == ("four", 3, ["1"])


def test_documents_of_the_tables(spark, odd):
    found = {r.doc_id: r for r in decontamination.contaminated_documents(spark, odd).drop("text").collect()}
    items = [tuple(r) for r in spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").collect()]
    sample = spark.read.parquet(f"{odd}/documents.parquet").where(F.length("text") < 3000).limit(200).collect()
    for row in sample:
        n_words, hit, named = brute_force(row.text, items)
        assert (found[row.doc_id].n_words, found[row.doc_id].n_hit, found[row.doc_id].n_items) == (n_words, len(hit), len(named))


def test_automaton_knows_every_run():
    pick = random.Random(1)
    items = [(i, [pick.randrange(3) for _ in range(pick.randrange(1, 12))]) for i in range(30)]
    automaton = SuffixAutomaton(items, 3)
    runs = {tuple(words[a:b]) for _, words in items for a in range(len(words)) for b in range(a + 1, len(words) + 1)}
    counted = sum(automaton.length[s] - automaton.length[automaton.link[s]] for s in range(1, len(automaton.link)))
    assert counted == len(runs)
