"""Text operators against brute-force versions over small rows made up for the tests."""

import hashlib
import itertools
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeshore.llm import (
    compression_quality,
    near_duplicates,
    packing,
    pii,
    pitman_yor,
    quality_lines,
    repeated_spans,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [(-1, None), (-2, ""), (-3, " \n\t "), (-4, "one"), (-5, "One"), (-6, "é# é\ta\x0bb"), (-7, "w " * 3000),
       (-8, "a b c d e a b c d e"), (-9, "x\n\nx\n \n "), (-9, "x\n\nx\n \n ")]


def prose(count, words=120, seed=5):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    return [(i, ". ".join(" ".join(rng.choices(vocabulary, k=8)) for _ in range(words // 8)) + ".") for i in range(count)]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_components(rows):
    sets = {}
    for doc_id, text in rows:
        words = WORD.findall(lower(text))
        sets[doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    smallest = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets
             if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0]
    for _ in sets:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return {i: (len(sets[i]), smallest[i]) for i in sets}


def test_near_duplicates_equal_brute_force(texts):
    rng, rows = random.Random(1), [*ODD, *prose(20)]
    base = rows[-1][1].split()
    for i in range(60):     # a family of near copies around the limit
        copy = list(base)
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(len(copy))] = f"new{rng.random()}"
        rows.append((100 + i, " ".join(copy)))
    found = near_duplicates.near_duplicates(texts(rows)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(rows)


def test_similar_texts_that_cannot_link_are_not_compared(texts, monkeypatch):
    rng, base, rows = random.Random(3), prose(1, words=152)[0][1].split(), []
    for i in range(150):    # each has five words, and so 25 of 148 shingles, of its own
        copy = list(base)
        for k in range(5):
            copy[10 + 30 * k + rng.randrange(8)] = f"new{i}x{k}"
        rows.append((i, " ".join(copy)))
    compared, staged = [], near_duplicates.staged

    def watched(df):
        result = staged(df)
        if "asking" in result.columns:
            compared.append(result.count())
        return result

    monkeypatch.setattr(near_duplicates, "staged", watched)
    found = near_duplicates.near_duplicates(texts(rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(rows)
    assert compared == [0]


def test_quality_counts_equal_brute_force(texts):
    rows = [*ODD, *prose(5)]
    field = quality_lines.LineField(np.eye(1, 12).ravel(), 0.0)
    for r in quality_lines.quality_rules(texts(rows), field).collect():
        text = dict(rows)[r.doc_id] or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert r.kept == (not r.base_failed)


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_finds_the_best_labels(seed):
    rng = np.random.default_rng(seed)
    score, same = rng.normal(size=9), 0.7
    text = np.array([0, 0, 0, 0, 0, 1, 1, 1, 1])

    def value(labels):
        joined = text[1:] == text[:-1]
        return score @ labels + same * ((labels[1:] == labels[:-1]) & joined).sum()

    best = max(value(np.array([i >> k & 1 for k in range(9)])) for i in range(512))
    assert value(quality_lines.viterbi(score, text, same).astype(int)) == pytest.approx(best)


def test_quality_rules_tell_labelled_documents_apart(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    field = quality_lines.train_field(docs, labels.where("doc_id % 2 = 0"))
    verdicts = quality_lines.quality_rules(docs, field).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed")
    right = verdicts.selectExpr("avg(int(kept = (quality = 1))) a").first()["a"]
    assert right > 0.95


def test_compression_scores_on_held_out_documents(spark, sf001, texts):
    scores = compression_quality.document_scores(spark, sf001)
    judged = scores.where("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    assert judged.selectExpr("avg(int(predicted = quality)) a").first()["a"] > 0.9
    model = compression_quality.fit_classifier(["good text here"], [1])
    assert {r.score > 0.99 for r in compression_quality.score_quality(texts(ODD), model).collect()} == {True}


def test_packing_restores_every_document(texts):
    from tokenizers import Tokenizer

    rows = [*ODD[:-1], *prose(30), (900, "word " * 5000)]
    pieces = packing.pack_documents(texts(rows), packing.default_ranks(), with_ids=True).collect()
    encoder = Tokenizer.from_file(packing.default_ranks().replace(".tiktoken", ".json"))
    whole, places = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        assert p.start == len(whole[p.doc_id]) and p.length == len(p.ids) <= 2048
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        whole[p.doc_id] += p.ids
        places[p.sequence_id].append((p.offset, p.length))
    for doc_id, text in rows:
        assert whole[doc_id] == [*encoder.encode(text or "", add_special_tokens=False).ids, 0]
    for spans in places.values():
        spans.sort()
        assert spans[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:]))
        assert sum(spans[-1]) <= 2048


def test_best_two_fit_replaces_the_smallest_piece():
    bins = packing.best_two_fit({60: 1, 30: 1, 20: 1, 19: 1}, 100)
    assert bins == [({60: 1, 20: 1, 19: 1}, 1), ({30: 1}, 1)]    # 60 + 30 leaves 10; 60 + 20 + 19 leaves 1
    many = packing.best_two_fit({60: 1000, 40: 700, 30: 5}, 100)
    assert sum(times for _, times in many) == 1000 and len(many) < 5


def test_packing_does_not_depend_on_files(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    packed = [packing.pack_documents(layout, packing.default_ranks()).agg(
        F.countDistinct("sequence_id").alias("n"), F.sum("length").alias("tokens")).first()
        for layout in (docs.coalesce(1), docs.repartition(50), docs.repartitionByRange(20, F.length("text")))]
    assert len(set(packed)) == 1 and packed[0]["n"] <= packed[0]["tokens"] / 2048 + 1.5


def test_spans_do_not_depend_on_batches(texts):
    # Made-up texts; each pair shares 44 words, which is one run but fewer words than a passage.
    shared = [" ".join(f"w{pair}x{i}" for i in range(44)) for pair in range(12)]
    docs = texts([(2 * pair + copy, text) for pair, text in enumerate(shared) for copy in (0, 1)])
    removed = [{r.doc_id for r in repeated_spans.remove_repeated_spans(docs.repartition(n)).where("n_removed > 0").collect()} for n in (1, 24)]
    assert removed[0] == removed[1]


def brute_values(text):
    text = text or ""
    digits = lambda s: [int(c) for c in s if c.isdigit()]

    def luhn(s):
        d = digits(s)[::-1]
        return 16 <= len(d) <= 19 and sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(d)) % 10 == 0

    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", luhn),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15)]
    return [f"{k}:{m.start()}:{m.end()}" for k, p, ok in kinds for m in re.finditer(p, text) if ok(m[0])]


# Made-up addresses and numbers in awkward places.
PERSONAL = [(1, "a@b.c_d@e.f x@y z@w..q 😀 é@é.com a@b.c"), (2, "1.2.3.4.5.6.7.8 300.1.1.1 001.02.3.255"),
            (3, "+1 (234) 567-8901; 4111 1111 1111 1111, 4111-1111-1111-1112 +49 30 123456"), (4, "9" * 30000),
            (5, "a" * 30000 + "@" + "b.c" * 9000), (6, "4111 1111  4111 1111 1111 1111")]


def test_personal_data_equals_plain_patterns(spark, texts, workdir):
    rows = [*ODD[:-1], *PERSONAL]
    texts(rows).write.parquet(f"{workdir}/documents.parquet")
    for r in pii.personal_data_spans(spark, workdir).collect():
        expected = ",".join(brute_values(dict(rows)[r.doc_id]))
        assert r.base_sha256 == hashlib.sha256(expected.encode()).hexdigest() and r.spans == expected


def test_words_that_disclose_a_value_are_replaced(texts):
    # An invented person beside an invented address, in different sentences.
    rows = [(1, "so Marlowe wrote jane@x.org again"), (2, "with Marlowe, jane@x.org fine"), (3, "hm Marlowe, jane@x.org yes"),
            *((10 + i, t) for i, t in prose(20))]
    done = pii.sanitise(texts(rows))
    assert done.columns == texts(rows).columns
    clean = {r.doc_id: r.text for r in done.collect()}
    assert clean[1] == "so [TERM] wrote [EMAIL] again" and clean[2] == "with [TERM], [EMAIL] fine"
    assert all(clean[i] == t for i, t in rows if i >= 10)


def test_disclosing_words_are_replaced_in_the_whole_text(texts):
    # The name and the address are made up for the test.
    far = "and so the day went on without any news " * 5
    rows = [(i, f"(Quillfeather) q{i} wrote from kim@example.org on day{i}. {far}Then QUILLFEATHER, left.") for i in range(4)]
    rows += [(4, f"Quillfeather: kim@example.org. {far}"), *((10 + i, f"It wrote from there. {far}") for i in range(300))]
    found = {r.doc_id: r.text for r in pii.sanitise(texts(rows)).collect()}
    assert found[0] == f"([TERM]) q0 wrote from [EMAIL] on day0. {far}Then [TERM], left."
    assert found[4] == f"[TERM]: [EMAIL]. {far}"


def test_repeated_passages_stay_once(texts):
    passage = ("The river stands high at the old bridge. Nobody in the town has seen such water before. "
               "Boats lie tied to the trees along the lower road.")
    rows = [(1, f"First page. {passage} Its own end."), (2, f"Another start\n{passage}\nAnother end."),
            (3, passage.upper()), *((10 + i, t) for i, t in prose(5)), *ODD]
    found = {r.doc_id: r for r in repeated_spans.remove_repeated_spans(texts(rows)).collect()}
    assert found[1].text == rows[0][1] and found[2].text == "Another start\nAnother end." and found[3].text == ""
    assert all(found[i].text == t for i, t in rows if i not in (2, 3))


def test_repeated_passages_inside_sentences_are_removed(texts):
    rng = random.Random(3)
    some = lambda count: " ".join(f"x{rng.randrange(10**6)}" for _ in range(count))
    passages = [some(50) for _ in range(40)]
    first = [(i, f"{some(5)} {p} {some(7)}") for i, p in enumerate(passages)]
    again = [(100 + i, f"{some(30)} {p} {some(11)}. {some(4)}") for i, p in enumerate(passages)]
    found = {r.doc_id: r for r in repeated_spans.remove_repeated_spans(texts([*first, *again])).collect()}
    assert all(found[i].text == text for i, text in first)
    for i, text in again:
        words, left = text.split(), found[i].text.split()
        assert left[:30] == words[:30] and left[-15:] == words[-15:] and len(left) <= 45 + 8 and found[i].n_removed == 1


def test_language_model_counts_and_perplexity(texts):
    rows = [*ODD[:-1], *prose(150)]
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i, _ in rows}
    tokens = {i: [*WORD.findall(lower(t)), None] for i, t in rows}
    counts = Counter(w for i in tokens if not held[i] for w in tokens[i])
    total = sum(counts.values())
    found = pitman_yor.score_documents(texts(rows)).collect()
    assert len(found) == len(rows)
    for r in found:
        own = tokens[r.doc_id]
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held[r.doc_id], len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def held_out_ids(count):
    return list(itertools.islice((i for i in itertools.count(10_000) if zlib.crc32(str(i).encode()) % 10 == 0), count))


def test_language_model_probabilities_sum_to_one(texts, monkeypatch):
    monkeypatch.setattr(pitman_yor, "BLOCK_TOKENS", 700)    # several blocks, and contexts split over buckets
    rng = random.Random(3)
    learned = [(i, " ".join(rng.choices("ab", k=rng.choice([0, 1, 1, 2])))) for i in range(3000)]
    every = [" ".join(words) for k in range(8) for words in itertools.product("abz", repeat=k)]    # z is never learned
    ids = held_out_ids(len(every))
    found = pitman_yor.score_documents(texts([*learned, *zip(ids, every)]).repartition(3)).where("doc_id >= 10000").collect()
    # Longer texts than these have hardly any probability left.
    assert sum(10 ** r.score for r in found) == pytest.approx(1, abs=1e-3)


def test_language_model_knows_word_order(texts):
    rng = random.Random(4)
    after = {f"w{i}": rng.sample(range(60), 3) for i in range(60)}

    def text():
        words = ["w0"]
        while len(words) < 60:
            words.append(f"w{rng.choice(after[words[-1]])}")
        return words

    tried = [text() for _ in range(10)]
    shuffled = [rng.sample(words, len(words)) for words in tried]
    ids = held_out_ids(20)
    rows = [(i, " ".join(text())) for i in range(300)] + list(zip(ids, map(" ".join, tried + shuffled)))
    score = {r.doc_id: r.score for r in pitman_yor.score_documents(texts(rows)).collect()}
    assert all(score[a] > score[b] + 20 for a, b in zip(ids[:10], ids[10:]))


def test_language_model_sends_in_full_only_what_occurs_again(texts, monkeypatch):
    monkeypatch.setattr(pitman_yor, "BLOCK_TOKENS", 700)
    sent, seated = [], pitman_yor._seated

    def watched(requests, depth, **options):
        rows = requests.select("words").collect()
        sent.append((depth, sum(len(pitman_yor._unpacked(pa.array([row.words]), np.uint64)) for row in rows)))
        return seated(requests, depth, **options)

    monkeypatch.setattr(pitman_yor, "_seated", watched)
    # Made-up words: every pair occurs once, but for one phrase that all texts share.
    rows = [(i, " ".join([f"a{i}x{k}" for k in range(40)] + ["the", "same", "old", "end"])) for i in range(100)]
    found = pitman_yor.score_documents(texts(rows).repartition(4)).collect()
    assert len(found) == 100 and all(r.n_tokens == 45 for r in found)
    depths = dict(sent)
    assert depths[-1] > 4000 and depths[2] < 500 and depths[1] < 500


def test_stirling_numbers_count_seatings():
    table = np.exp(pitman_yor.log_stirling(3, 0.5))
    assert table[3, 1:4] == pytest.approx([0.5 * 1.5, 0.5 + 1.0, 1.0])


def test_empty_tables(texts):
    none = texts([])
    field = quality_lines.LineField(np.eye(1, 12).ravel(), 0.0)
    for result in (near_duplicates.near_duplicates(none), repeated_spans.remove_repeated_spans(none), pii.sanitise(none),
                   packing.pack_documents(none, packing.default_ranks()), pitman_yor.score_documents(none),
                   quality_lines.quality_rules(none, field), quality_lines.good_documents(none, field)):
        assert result.count() == 0
