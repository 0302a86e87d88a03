"""Quality rules from line labels: which lines of a document are content?

A linear-chain conditional random field labels every line content or
boilerplate from its looks and its neighbours' labels; Viterbi decoding finds
the best label sequence. A document is kept when enough of its words stand
in content lines and it passes two plain rules on length and repetition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import bound_batches
from lakeshore.llm.words import laid_out, mix, span_hashes, spaces, window_hashes, word_spans
from lakeshore.sources.tables import read_table

#: Labelled documents that the field is fitted to, at most; everything else uses all rows.
TRAINING_DOCUMENTS = 1500
CONTENT_SHARE = 0.5
RULES_SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                "n_repeat_words long, base_failed boolean, kept boolean, content_share double")
SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MARGIN = 1.0


@dataclass
class LineField:
    """Weights of the field: the score of "content" per feature, and of two
    neighbouring lines having the same label."""

    features: np.ndarray
    same: float


@dataclass
class Measured:
    """Counts per text, and per line: features, words and the text it is in."""

    counts: dict[str, np.ndarray]
    features: np.ndarray
    words: np.ndarray
    text: np.ndarray


def measure(column) -> Measured:
    """Measure the texts of an Arrow string array and all of their lines."""
    data, at = laid_out(column)
    texts = len(at) - 1
    starts, ends = word_spans(data)
    bounds = np.searchsorted(starts, at)
    inside = ~spaces(data)

    def running(mask: np.ndarray) -> np.ndarray:
        return np.concatenate(([0], np.cumsum(mask)))

    chars = running(inside & ((data & 0xC0) != 0x80))
    symbols = running(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))
    # Lines end at every line break; the one after a text closes its last line.
    line_end = np.flatnonzero(data == 10)
    line_start = np.concatenate(([0], line_end[:-1] + 1)) if len(line_end) else line_end
    text = np.searchsorted(at, line_start, "right") - 1
    first_word, next_word = np.searchsorted(starts, line_start), np.searchsorted(starts, line_end)
    words = next_word - first_word
    line_hash = mix(span_hashes(data, line_start, line_end) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    worded = np.flatnonzero(words > 0)
    _, first = np.unique(line_hash[worded], return_index=True)
    repeated = np.zeros(len(words), bool)
    repeated[worded] = True
    repeated[worded[first]] = False

    counts = {
        "n_words": np.diff(bounds), "word_chars": np.diff(chars[at]), "n_symbols": np.diff(symbols[at]),
        "n_dup_lines": np.bincount(text[repeated], minlength=texts),
        "n_repeat_words": _repeat_words(span_hashes(data, starts, ends), bounds),
    }
    size = np.maximum(1, chars[line_end] - chars[line_start])
    share = lambda total: (total[line_end] - total[line_start]) / size
    upper, digits = running((data >= 65) & (data <= 90)), running((data >= 48) & (data <= 57))
    marks = running(np.isin(data, np.frombuffer(b"!?;:/\\{}[]()=_~@^+", np.uint8)))
    last = data[np.maximum(line_end - 1, 0)]
    per_word = size / np.maximum(1, words)
    features = np.column_stack([
        np.ones(len(words)), share(symbols) > 0.02, share(symbols) > 0.1, share(upper) > 0.3, share(digits) > 0.15,
        share(marks) > 0.05, repeated, words < 3, words > 8, ~np.isin(last, np.frombuffer(b".!?", np.uint8)),
        per_word < 3, per_word > 12,
    ]).astype(np.float32)
    return Measured(counts, features, words, text)


def _repeat_words(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Words of each text inside runs of WINDOW words that the text has twice or more."""
    runs = window_hashes(words, WINDOW)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = text[:len(runs)] == text[WINDOW - 1:] if len(runs) else np.empty(0, bool)
    at = np.flatnonzero(whole)
    keys = mix(runs[at] + text[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys)
    equal = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][equal]] = True
    twice[order[:-1][equal]] = True
    cover = np.zeros(len(words) + 1, np.int64)
    cover[at[twice]] += 1
    cover[at[twice] + WINDOW] -= 1
    return np.bincount(text[np.cumsum(cover)[:-1] > 0], minlength=len(bounds) - 1)


def viterbi(score: np.ndarray, text: np.ndarray, same: float) -> np.ndarray:
    """The best label of each line (true: content) for one chain per text.

    ``score`` is what "content" gains over "boilerplate" on each line, and
    ``same`` what two equal neighbours gain. With two labels, the lead of the
    best path ending in "content" carries everything that decoding needs: it
    is the previous lead, bounded by the price of a change, plus the score.
    Ties go to "content".
    """
    lead, leads, before = 0.0, [], -1
    for gain, chain in zip(score.tolist(), text.tolist()):
        lead = gain if chain != before else min(max(lead, -same), same) + gain
        leads.append(lead)
        before = chain
    labels = [False] * len(leads)
    after, label = -1, True
    chains = text.tolist()
    for i in range(len(leads) - 1, -1, -1):
        if chains[i] != after:
            label = leads[i] >= 0
        else:
            label = leads[i] >= (-same if label else same)
        labels[i] = label
        after = chains[i]
    return np.array(labels, bool)


def fit_field(measured: Measured, content: np.ndarray, rounds: int = 8) -> LineField:
    """Fit the field with the averaged structured perceptron.

    ``content`` holds the wanted label of each line. Decoding is handicapped by
    MARGIN against the wanted labels, so that plain lines get a clear score. The reward for equal
    neighbours stays within a few lines' scores, so that one odd line in a
    good document, or one good line in a bad one, can still be told apart.
    """
    weights = np.zeros(measured.features.shape[1])
    same, total, total_same = 0.5, np.zeros_like(weights), 0.0
    joined = measured.text[1:] == measured.text[:-1]
    handicap = np.where(content, MARGIN, -MARGIN)
    scale = 1 / max(1, len(content))
    rate = 4.0
    for _ in range(rounds * 5):
        got = viterbi(measured.features @ weights - handicap, measured.text, same)
        weights += rate * scale * (measured.features.T @ (content.astype(float) - got)) * 2
        gain = ((content[1:] == content[:-1]) & joined).sum() - ((got[1:] == got[:-1]) & joined).sum()
        same = float(np.clip(same + rate * scale * gain, 0.1, 2.0))
        total += weights
        total_same += same
        rate *= 0.95
    return LineField(total / (rounds * 5), total_same / (rounds * 5))


def train_field(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LineField:
    """Fit the field to the lines of at most ``most`` labelled documents.

    ``labels`` has doc_id and quality (1: good); its lines count as content
    and those of quality 0 as boilerplate. Half of the sample has either
    label if there are enough. Without labels of both kinds every line is content.
    """
    import pyarrow as pa

    picked = [labels.where(F.col("quality") == value).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2) for value in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    rows = sample.select("quality", "text").toArrow().combine_chunks()
    quality = rows["quality"].to_numpy()
    if len(set(quality.tolist())) < 2:
        return LineField(np.eye(1, 12).ravel(), 0.0)
    measured = measure(pa.concat_arrays(rows["text"].chunks))
    return fit_field(measured, quality[measured.text] == 1)


def judge(column, field: LineField) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Counts of each text, whether it fails the plain rules, and its share of words in content lines."""
    found = measure(column)
    content = viterbi(found.features @ field.features, found.text, field.same)
    n = found.counts["n_words"]
    share = np.bincount(found.text, found.words * content, len(n)) / np.maximum(1, n)
    return found.counts, (n < 10) | (100 * found.counts["n_repeat_words"] > 20 * n), share


def quality_rules(docs: DataFrame, field: LineField, content_share: float = CONTENT_SHARE) -> DataFrame:
    """One row per row of ``docs``: its counts, and whether it is kept.

    ``base_failed`` is set for fewer than 10 words, or when over a fifth of the
    words are in repeated 5-word runs; so null and empty texts fail. Ties in
    decoding count as content. Repeated rows are judged alike, other columns
    are ignored, and an empty table gives an empty result.
    """
    bound_batches(docs.sparkSession)

    def report(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            counts, failed, share = judge(batch.column(1), field)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), *(pa.array(x.astype(np.int64)) for x in counts.values()),
                 pa.array(failed), pa.array(~failed & (share >= content_share)), pa.array(share)],
                ["doc_id", *counts, "base_failed", "kept", "content_share"])

    return docs.select("doc_id", "text").mapInArrow(report, RULES_SCHEMA)


def good_documents(docs: DataFrame, field: LineField, content_share: float = CONTENT_SHARE) -> DataFrame:
    """The rows of ``docs`` that ``quality_rules`` keeps, with all their columns."""
    bound_batches(docs.sparkSession)
    place = docs.columns.index("text")

    def keep(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            _, failed, share = judge(batch.column(place), field)
            yield batch.filter(pa.array(~failed & (share >= content_share)))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality rules over all documents, the field fitted to the labels."""
    docs = read_table(spark, tables_dir, "documents")
    return quality_rules(docs, train_field(docs, read_table(spark, tables_dir, "labels")))
