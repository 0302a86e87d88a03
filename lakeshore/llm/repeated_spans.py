"""Remove passages that an earlier document already has.

Every run of several consecutive sentences is hashed and matched over the
whole corpus. So are runs of RUN_WORDS words that start at words chosen by
content, for passages that start or end inside a sentence: every stretch of
PASSAGE_WORDS words holds such a run, and has it wherever it stands. Of equal
runs the first one stays, by doc_id and place; in all other places its words
are removed. Of a passage cut out of longer sentences, fewer than
PASSAGE_WORDS - RUN_WORDS + 1 words can stay at either end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import bound_batches, staged
from lakeshore.llm.words import laid_out, run_hashes, span_hashes, window_hashes, word_spans
from lakeshore.sources.tables import read_table

#: A run has at least so many sentences and words; one sentence of LONG_WORDS is a run too.
LEAST_SENTENCES, LEAST_WORDS, LONG_WORDS = 2, 20, 40
#: A repeated stretch of PASSAGE_WORDS is found wherever it starts and ends, by its runs of RUN_WORDS.
PASSAGE_WORDS, RUN_WORDS = 50, 42
#: So many words from each place on decide whether a run starts there.
START_WORDS = 3


@dataclass
class Sentences:
    """Sentences of several texts: the text each is in, and where it starts.

    ``text_start`` has the first sentence of each text, and one entry more.
    """

    data: np.ndarray
    at: np.ndarray
    words: np.ndarray
    word_byte: np.ndarray
    first_word: np.ndarray
    first_byte: np.ndarray
    text: np.ndarray
    text_start: np.ndarray


def split_sentences(column) -> Sentences:
    """A sentence ends with a word that ends in ``.``, ``!`` or ``?``, or with its line."""
    data, at = laid_out(column)
    starts, ends = word_spans(data)
    words = span_hashes(data, starts, ends, fold_case=True)
    if not len(words):
        none = np.empty(0, np.int64)
        return Sentences(data, at, words, none, np.zeros(1, np.int64), none, none, np.zeros(len(at), np.int64))
    lines = np.concatenate(([0], np.cumsum(data == 10)))
    closing = np.isin(data[ends - 1], np.frombuffer(b".!?", np.uint8))
    new_line = lines[starts[1:]] > lines[ends[:-1]]
    first = np.flatnonzero(np.concatenate(([True], closing[:-1] | new_line)))
    text = np.searchsorted(at, starts[first], "right") - 1
    return Sentences(data, at, words, starts, np.append(first, len(words)), starts[first], text,
                     np.searchsorted(text, np.arange(len(at))))


def sentence_runs(found: Sentences) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each run of sentences, the word after its last, and the run's hash.

    From every sentence, the shortest run onwards and the shortest run
    backwards that is long enough. Both depend on the run's own words only, so
    a passage gives the same runs wherever it stands, up to its last sentence.
    """
    words, count = found.first_word, len(found.text)
    own = np.arange(count)
    onwards = np.minimum(np.maximum(own + LEAST_SENTENCES - 1, np.searchsorted(words, words[:-1] + LEAST_WORDS) - 1),
                         np.searchsorted(words, words[:-1] + LONG_WORDS) - 1)
    back = np.maximum(np.minimum(own - LEAST_SENTENCES + 1, np.searchsorted(words, words[1:] - LEAST_WORDS, "right") - 1),
                      np.searchsorted(words, words[1:] - LONG_WORDS, "right") - 1)
    first, last = np.concatenate((own, back)), np.concatenate((onwards, own))
    inside = (first >= 0) & (last < count)
    first, last = first[inside], last[inside]
    whole = found.text[first] == found.text[last]
    pairs = np.unique(first[whole] * np.int64(max(1, count)) + last[whole])
    first, last = pairs // max(1, count), pairs % max(1, count)
    first, last = words[first], words[last + 1]
    return first, last, run_hashes(found.words, first, last)


def word_runs(found: Sentences) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``sentence_runs``, for runs of RUN_WORDS words.

    A run starts where the hash of the next few words is the least of some
    stretch of neighbouring places, so equal passages have equal starts. A run
    of one repeated word is no passage.
    """
    words, places = found.words, PASSAGE_WORDS - RUN_WORDS + 1
    if len(words) < RUN_WORDS:
        none = np.empty(0, np.int64)
        return none, none, np.empty(0, np.uint64)
    chance = window_hashes(words, START_WORDS)
    text = np.repeat(found.text, np.diff(found.first_word))
    least = np.lib.stride_tricks.sliding_window_view(chance, places).min(1)
    # Stretches that reach into the next text choose nothing.
    reach = places + START_WORDS - 2
    least[text[:len(least)] != text[reach:reach + len(least)]] = 0
    chosen = np.zeros(len(chance), bool)
    for k in range(places):
        chosen[k:k + len(least)] |= chance[k:k + len(least)] == least
    first = np.flatnonzero(chosen[:len(words) - RUN_WORDS + 1])
    changes = np.concatenate(([0], np.cumsum(words[1:] != words[:-1])))
    last = first + RUN_WORDS - 1
    first = first[(text[first] == text[last]) & (changes[first] < changes[last])]
    return first, first + RUN_WORDS, run_hashes(words, first, first + RUN_WORDS)


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, text, n_sentences and n_removed of every row of ``docs``.

    ``n_removed`` counts the sentences that are removed, wholly or in part.
    Null texts stay null; empty texts have no sentences. Documents are told
    apart by doc_id, so repeated rows of one document don't count as repeats
    of each other. Words are compared without regard to the case of A-Z and
    to white space. Other columns are dropped.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")

    def to_runs(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            found = split_sentences(batch.column(1))
            first, last, key = map(np.concatenate, zip(sentence_runs(found), word_runs(found)))
            text = np.searchsorted(found.at, found.word_byte[first], "right") - 1
            start = np.searchsorted(found.word_byte, found.at)[text]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()).take(pa.array(text)), pa.array(key.view(np.int64)),
                 pa.array((first - start).astype(np.int32)), pa.array((last - start).astype(np.int32))], ["doc_id", "run", "first", "last"])

    runs = docs.mapInArrow(to_runs, "doc_id long, run long, first int, last int")
    repeated = staged(runs.groupBy("run").agg(F.min(F.struct("doc_id", "first")).alias("original"), F.count("*").alias("n"))
                      .where(F.col("n") > 1).select("run", "original"))
    copies = runs.join(repeated, "run").where(F.struct("doc_id", "first") != F.col("original"))
    removed = copies.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("removed"))

    def clean(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            found = split_sentences(batch.column(1))
            texts, sentences, gone = batch.column(1).to_pylist(), np.diff(found.text_start), []
            word_start = np.searchsorted(found.word_byte, found.at)
            for i, spans in enumerate(batch.column(2).to_pylist()):
                if not spans:
                    gone.append(0)
                    continue
                a, b = word_start[i], word_start[i + 1]
                drop = np.zeros(b - a + 1, np.int64)
                np.add.at(drop, [span["first"] for span in spans], 1)
                np.add.at(drop, [span["last"] for span in spans], -1)
                drop = np.cumsum(drop)[:-1] > 0
                firsts = found.first_word[found.text_start[i]:found.text_start[i + 1]] - a
                gone.append(int(np.logical_or.reduceat(drop, firsts).sum()))
                # What stays: up to the first word, then from each kept word to the next removed one.
                edges = np.flatnonzero(np.diff(np.concatenate(([True], drop, [True])).view(np.int8)))
                cuts = np.append(found.word_byte[a:b], found.at[i + 1] - 1)
                kept = [found.data[found.at[i]:cuts[0]], *(found.data[cuts[x]:cuts[y]] for x, y in edges.reshape(-1, 2))]
                texts[i] = np.concatenate(kept).tobytes().decode()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(texts, pa.string()), pa.array(sentences.astype(np.int64)),
                 pa.array(gone, pa.int64())], ["doc_id", "text", "n_sentences", "n_removed"])

    return docs.join(removed, "doc_id", "left").select("doc_id", "text", "removed").mapInArrow(
        clean, "doc_id long, text string, n_sentences long, n_removed long")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that earlier documents have."""
    return remove_repeated_spans(read_table(spark, tables_dir, "documents"))
