"""Pack documents into fixed-length training sequences by best-two-fit.

The bins are planned for the whole table from the number of pieces of each
length: at most as many numbers as a sequence has tokens. A bin that fits is
repeated as long as there are pieces for it, so the plan stays small too. Each piece
then finds its place by its length and its rank among pieces of that length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import bound_batches, staged
from lakeshore.llm.tokens import byte_bpe
from lakeshore.sources.tables import read_table

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class _Lengths:
    """Unpacked pieces, counted by length: finds the longest that fits in a gap."""

    def __init__(self, counts: dict[int, int]):
        self.waiting = {length: n for length, n in counts.items() if n}
        self.sizes = sorted(self.waiting)

    def longest(self, room: int) -> int:
        """The greatest waiting length of at most ``room``; 0 if there is none."""
        at = bisect_right(self.sizes, room)
        return self.sizes[at - 1] if at else 0

    def take(self, length: int, n: int = 1) -> None:
        self.waiting[length] -= n
        if not self.waiting[length]:
            del self.waiting[length]
            self.sizes.remove(length)

    def put(self, length: int) -> None:
        if length not in self.waiting:
            self.waiting[length] = 0
            insort(self.sizes, length)
        self.waiting[length] += 1

    def best_two(self, room: int) -> tuple[int, int] | None:
        """The two waiting lengths with the greatest sum of at most ``room``."""
        best, low, high = None, 0, bisect_right(self.sizes, room) - 1
        while low <= high:
            a, b = self.sizes[low], self.sizes[high]
            if a + b > room or (low == high and self.waiting[a] < 2):
                high -= 1
                continue
            if best is None or a + b > sum(best):
                best = (a, b)
                if a + b == room:
                    break
            low += 1
        return best


def best_two_fit(counts: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Bins, as how many pieces of each length they hold, and how often each bin repeats.

    A bin is filled greedily with the longest pieces that fit. If a gap
    remains, its smallest piece is taken out again when two waiting pieces
    fill the wider gap more tightly. The next bin would be the same until one of
    its lengths runs short, so it is repeated that often at once.
    """
    waiting, bins = _Lengths(counts), []
    while waiting.sizes:
        content, room, smallest = Counter(), capacity, 0
        while length := waiting.longest(room):
            waiting.take(length)
            content[length] += 1
            room, smallest = room - length, length
        if room and waiting.sizes:
            pair = waiting.best_two(room + smallest)
            if pair and sum(pair) > smallest:
                for length in pair:
                    waiting.take(length)
                waiting.put(smallest)
                content = content - Counter([smallest]) + Counter(pair)
        more = min(waiting.waiting.get(length, 0) // n for length, n in content.items())
        if more:
            for length, n in content.items():
                waiting.take(length, more * n)
        bins.append((content, 1 + more))
    return bins


def _places(bins: list[tuple[Counter, int]]) -> np.ndarray:
    """For each bin and length in it: length, first rank, pieces in a bin, first sequence, first offset."""
    used, rows, sequence = Counter(), [], 0
    for content, times in bins:
        offset = 0
        for length, n in content.items():
            rows.append((length, used[length], n, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _cut_into_pieces(docs: DataFrame, ranks_path: str, capacity: int, with_ids: bool) -> DataFrame:
    """Every piece, with the task that cut it and its number among the task's pieces of its length."""

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext

        encoder, task, seen = byte_bpe(ranks_path), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                tokens = np.array([*encoder.encode_ordinary(text or ""), SEPARATOR_ID], "<u4")
                cuts = [0, *range(len(tokens) % capacity or capacity, len(tokens) + 1, capacity)]
                for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id, number, a, b - a, zlib.crc32(tokens[a:b].tobytes()), task, seen[b - a],
                                 tokens[a:b].astype(np.int32) if with_ids else None))
                    seen[b - a] += 1
            types = [pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)], names)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA + ", task long, place long, ids array<int>")


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = SEQUENCE_TOKENS,
                   with_ids: bool = False) -> DataFrame:
    """One row per piece of a document, with its place in a packed sequence.

    A document is its token ids and one separator. Only documents longer than
    ``capacity`` are cut: into pieces of exactly ``capacity`` tokens, the
    first one shorter if need be. Null and empty texts are a lone separator;
    repeated rows are packed as often as they occur; other columns are
    ignored, and an empty table gives an empty result. ``with_ids`` adds each
    piece's ids (array<int>). The number of sequences depends on the documents
    only, not on how they are spread over files.
    """
    bound_batches(docs.sparkSession)
    pieces = staged(_cut_into_pieces(docs, ranks_path, capacity, with_ids))
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {row["length"]: row["n"] for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(best_two_fit(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (pieces.join(by_task.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n"), ["length", "task"])
              .withColumn("rank", F.col("before") + F.col("place")))

    def assign(batches: Iterator) -> Iterator:
        import pyarrow as pa

        first_of_length = np.searchsorted(places[:, 0], np.arange(capacity + 2))
        for batch in batches:
            length, rank = (batch.column(i).to_numpy() for i in (3, 5))
            at = np.zeros(len(length), np.int64)
            for one in np.unique(length):
                own, low, high = length == one, first_of_length[one], first_of_length[one + 1]
                at[own] = low + np.searchsorted(places[low:high, 1], rank[own], "right") - 1
            _, first, n, sequence, offset = places[at].T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence + (rank - first) // n), pa.array(offset + (rank - first) % n * length),
                 *batch.columns[6:]], ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * with_ids])

    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank", *["ids"] * with_ids).mapInArrow(
        assign, PIECE_SCHEMA + ", sequence_id long, offset long" + ", ids array<int>" * with_ids)


def default_ranks() -> str:
    """The vocabulary's rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), default_ranks())
