"""Remove passages of benchmark items from training texts.

The items' words form a suffix automaton that every task holds. Texts stream
through it, and wherever the longest run shared with an item reaches WINDOW
words, or covers a whole shorter item, those words are removed. Benchmarks
larger than one automaton may be are searched in several passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import bound_batches, staged
from lakeshore.llm.suffix_automaton import SuffixAutomaton
from lakeshore.llm.words import laid_out, span_hashes, window_hashes
from lakeshore.sources.tables import read_table

WINDOW = 10
#: Item words in one automaton; its memory in each task is about 1 KB a word.
AUTOMATON_WORDS = 200_000
#: Neighbouring words that are looked up at once to pass over texts that share nothing.
_GRAM, _GRAM_BITS = 5, 22
FOUND_SCHEMA = "doc_id long, text string, n_words long, n_hit long, hits array<struct<first:long,last:long>>, items array<string>"

_WORD_BYTE = np.zeros(256, bool)
for _first, _last in ((48, 57), (65, 90), (97, 122), (128, 255)):
    _WORD_BYTE[_first:_last + 1] = True


def split_words(column) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, text starts, and the hash, first and end byte of each word of a string column.

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII; the case of A-Z doesn't count.
    """
    data, at = laid_out(column)
    edge = np.diff(np.concatenate(([False], _WORD_BYTE[data], [False])).view(np.int8))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    return data, at, span_hashes(data, starts, ends, fold_case=True), starts, ends


class Matcher:
    """An automaton of items, and a table of their short runs that says which words to send through it."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]], window: int) -> None:
        self.automaton = SuffixAutomaton([(item, words.tolist()) for item, words in items], window)
        self.least = min([window, *(len(words) for _, words in items if len(words))])
        self.gram = min(_GRAM, self.least)
        self.table = np.zeros(1 << _GRAM_BITS, bool)
        for _, words in items:
            self.table[window_hashes(words, self.gram) >> np.uint64(64 - _GRAM_BITS)] = True

    def stretches(self, words: np.ndarray, text: np.ndarray) -> np.ndarray:
        """First and end word of each stretch that may hold ``least`` words of an item."""
        known = self.table[window_hashes(words, self.gram) >> np.uint64(64 - _GRAM_BITS)]
        known &= text[:len(known)] == text[self.gram - 1:][:len(known)]
        owner = np.where(known, text[:len(known)], -1)
        cuts = np.flatnonzero(np.diff(owner, prepend=-2, append=-2))
        first, end = cuts[:-1], cuts[1:] + self.gram - 1
        return np.column_stack((first, end))[known[first] & (end - first >= self.least)]


def _matchers(items: DataFrame, window: int, most_words: int) -> Iterator[Matcher]:
    """One matcher for every ``most_words`` words of items, at least one."""
    group, size = [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = split_words(pa.array([row["text"]], pa.string()))[2]
        # A long item is cut into pieces that share all but one word of a window.
        for start in range(0, max(1, len(words) - window + 1), most_words):
            piece = words[start:start + most_words + window - 1]
            if size and size + len(piece) > most_words:
                yield Matcher(group, window)
                group, size = [], 0
            group.append((row["item_id"], piece))
            size += len(piece)
    yield Matcher(group, window)


def _without(data: np.ndarray, first: int, end: int, starts: np.ndarray, marks: np.ndarray) -> str:
    """The text from byte ``first`` to ``end`` without its marked words and what follows each of them."""
    edges = np.flatnonzero(np.diff(np.concatenate(([True], marks, [True])).view(np.int8)))
    cuts = np.append(starts, end)
    kept = [data[first:cuts[0]], *(data[cuts[a]:cuts[b]] for a, b in edges.reshape(-1, 2))]
    return np.concatenate(kept).tobytes().decode()


def remove_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                              automaton_words: int = AUTOMATON_WORDS) -> DataFrame:
    """doc_id, text, n_words, n_hit, hits and items of every row of ``docs`` (doc_id, text).

    ``hits`` are the runs of words (places from 0, the end excluded) that lie
    in a run of ``window`` words of an item, or in a whole item of fewer words.
    ``text`` comes without them; ``items`` are the distinct item_ids found there,
    sorted as text. ``items`` (item_id, text) without words match nothing, and
    one without item_id is removed from texts but isn't named. Null texts stay
    null and have no words. Repeated rows all return; other columns are dropped.
    An empty table gives an empty result, an empty benchmark removes nothing.
    """
    bound_batches(docs.sparkSession)
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                        F.array().cast("array<struct<first:long,last:long>>").alias("hits"),
                        F.array().cast("array<string>").alias("items"))
    waiting = None
    for matcher in _matchers(items, window, automaton_words):
        if waiting is not None:
            found = staged(_search(found, waiting, cut=False))
        waiting = matcher
    return _search(found, waiting, cut=True)


def _search(docs: DataFrame, matcher: Matcher, cut: bool) -> DataFrame:
    """Add what ``matcher`` finds to the hits and items of ``docs``; with ``cut``, remove all hits."""
    def search(batches: Iterator) -> Iterator:
        for batch in batches:
            column = batch.column(1)
            data, at, words, starts, _ = split_words(column)
            text = np.searchsorted(at, starts, "right") - 1
            bounds, marks = np.searchsorted(starts, at), np.zeros(len(words), bool)
            named = [set(items) for items in batch.column(5).to_pylist()]
            for i, hits in enumerate(batch.column(4).to_pylist()):
                for hit in hits:
                    marks[bounds[i] + hit["first"]:bounds[i] + hit["last"]] = True
            for a, b in matcher.stretches(words, text):
                own, items = matcher.automaton.search(words[a:b].tolist())
                marks[a:b] |= np.frombuffer(own, bool)
                named[text[a]] |= items
            totals = np.concatenate(([0], np.cumsum(marks)))
            counts, hits = totals[bounds[1:]] - totals[bounds[:-1]], [[] for _ in named]
            for i in np.flatnonzero(counts):
                edge = np.diff(np.concatenate(([False], marks[bounds[i]:bounds[i + 1]], [False])).view(np.int8))
                hits[i] = [{"first": a, "last": b} for a, b in np.flatnonzero(edge).reshape(-1, 2).tolist()]
            if cut and counts.any():
                texts = column.to_pylist()
                for i in np.flatnonzero(counts):
                    own = slice(bounds[i], bounds[i + 1])
                    texts[i] = _without(data, at[i], at[i + 1] - 1, starts[own], marks[own])
                column = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), column.cast(pa.string()), pa.array(np.diff(bounds).astype(np.int64)),
                 pa.array(counts.astype(np.int64)),
                 pa.array(hits, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                 pa.array([sorted(items - {None}) for items in named], pa.list_(pa.string()))],
                ["doc_id", "text", "n_words", "n_hit", "hits", "items"])

    return docs.mapInArrow(search, FOUND_SCHEMA)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with how much of it repeats benchmark items, and its text without that."""
    found = remove_benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "text")
