"""Exact n-gram Jaccard join of whole documents, by groups of similar ones.

Two documents link when their sets of word shingles overlap by a share of
their union. Documents are partitioned into small groups of similar ones and
each group keeps the union of its members' shingles (the rows of a
token-group matrix). A document is compared with a group's union first, and
only a group that could hold a link is opened and compared member by member.

What keeps the work in proportion to the corpus:

* documents with equal sets are one from the start;
* linked sets have several common shingles among the rarest quarter or so of
  either, so only those are matched, and documents without enough matches are
  done (rarity is estimated by a sketch of fixed size; it steers the effort and
  never the result);
* a text with too many rare shingles of its own links with nothing, however many
  similar texts there are, and isn't compared with them;
* inside a family of near copies, links to a few leaders and within groups come
  first, and groups that are then connected are not compared again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import bound_batches, staged
from lakeshore.llm.components import connected_components
from lakeshore.llm.words import mix, shingle_set, text_words
from lakeshore.sources.tables import read_table

SHINGLE_WORDS = 5
#: Links need 100 * |a & b| >= PERCENT * |a | b|.
PERCENT = 80
#: Members of a group, on average at most.
GROUP = 48
#: Members of a family that all of its groups are compared with.
LEADERS = 3
_SKETCH_BITS, _SKETCH_BLOCKS = 20, 64
#: Linked sets have one match more than their size over SPARE, see ``rare_first``.
SPARE = 20
#: Bits of the filter that picks documents whose sets are worth computing again.
_FILTER_BITS = 25


def _needed(size, percent: int):
    """Shingles that a set of ``size`` shares with any set it links to, at least."""
    return -(-percent * size // 100)


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Do two sorted sets overlap enough?"""
    if min(len(a), len(b)) < _needed(max(len(a), len(b)), percent):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def rare_first(shingles: np.ndarray, sketch: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set, enough to meet those of every linked set often.

    If two sets share m shingles, the k-th of these in order of rarity has
    m - k shared ones after it, so it is among the first n - m + k of either set.
    """
    order = np.lexsort((shingles, _rarity(shingles, sketch)))
    return shingles[order[:len(shingles) - _needed(len(shingles), percent) + len(shingles) // SPARE + 1]]


def _rarity(shingles: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    return sketch[(shingles >> np.uint64(64 - _SKETCH_BITS)).astype(np.int64)]


def _least_matches(size: Column, percent: int) -> Column:
    """Rare shingles that a set of ``size`` has in common with any set it links to, at least."""
    return F.floor(F.ceil(size * percent / 100) / SPARE) + 1


def _telling(size, percent: int):
    """How many of the rarest shingles tell a set apart: without them it links with no set of about its size."""
    return size - 2 * percent * size // (100 + percent) + size // 50


def _room(size: Column, told: Column, percent: int) -> Column:
    """Shingles that a set can share, at most, if ``told`` of its telling ones were matched: the others are its own."""
    return F.floor(2 * percent * size / (100 + percent)) - F.floor(size / 50) + told


def rarity_range(shingles: np.ndarray, sketch: np.ndarray, percent: int) -> tuple[int, int]:
    """Rarity of the last telling shingle, and of the last that ``rare_first`` takes (256: it takes all).

    A set whose rare shingles go beyond the telling ones of another has those
    that they share among its rare ones, so that they were matched.
    """
    rare = rare_first(shingles, sketch, percent)
    rarity = _rarity(rare, sketch)
    return int(rarity[:_telling(len(shingles), percent)].max(initial=0)), 256 if len(rare) == len(shingles) else int(rarity[-1])


def _summaries(docs: DataFrame, width: int) -> DataFrame:
    """Per document the size and a 128-bit hash of its set; per task, how often
    shingles of each hash bucket occur (rows with ``block``)."""

    def summarise(batches: Iterator) -> Iterator:
        import pyarrow as pa

        schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("key_a", pa.int64()), ("key_b", pa.int64()),
                            ("block", pa.int32()), ("counts", pa.binary())])
        seen = np.zeros(1 << _SKETCH_BITS, np.uint32)
        for batch in batches:
            sets = [shingle_set(words, width) for words in text_words(batch.column(1))]
            keys = [(mix(s).sum(dtype=np.uint64), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)) for s in sets]
            keys = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
            if sets:
                buckets = (np.concatenate(sets) >> np.uint64(64 - _SKETCH_BITS)).astype(np.int64)
                seen += np.bincount(buckets, minlength=len(seen)).astype(np.uint32)
            none = pa.nulls(len(sets))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys[:, 0]),
                 pa.array(keys[:, 1]), none.cast(pa.int32()), none.cast(pa.binary())], schema=schema)
        blocks = seen.reshape(_SKETCH_BLOCKS, -1)
        none = pa.nulls(_SKETCH_BLOCKS, pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, none, pa.array(np.arange(_SKETCH_BLOCKS, dtype=np.int32)),
                                          pa.array([b.tobytes() for b in blocks], pa.binary())], schema=schema)

    return staged(docs.select("doc_id", "text").mapInArrow(
        summarise, "doc_id long, n long, key_a long, key_b long, block int, counts binary"))


def _sketch(summaries: DataFrame) -> np.ndarray:
    """Rough rarity of each hash bucket's shingles, a byte each: the logarithm of their count."""

    def add(batches: Iterator) -> Iterator:
        import pyarrow as pa

        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[block] = total.get(block, 0) + np.frombuffer(counts, np.uint64 if len(counts) * _SKETCH_BLOCKS
                                                                   == 8 << _SKETCH_BITS else np.uint32).astype(np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()),
                                          pa.array([x.tobytes() for x in total.values()], pa.binary())], ["block", "counts"])

    rows = summaries.where("block is not null").select("block", "counts")
    # Sums within input splits first, then one task per block.
    summed = rows.mapInArrow(add, "block int, counts binary").repartition(_SKETCH_BLOCKS, "block") \
        .mapInArrow(add, "block int, counts binary").collect()
    out = np.zeros((_SKETCH_BLOCKS, (1 << _SKETCH_BITS) // _SKETCH_BLOCKS), np.uint64)
    for row in summed:
        out[row["block"]] = np.frombuffer(row["counts"], np.uint64)
    return (2 * np.log2(1.0 + out)).astype(np.uint8).ravel()


def _id_slot() -> list[Column]:
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(1 << _FILTER_BITS))
    return [F.bitmap_bucket_number(slot).alias("bucket"), F.bitmap_bit_position(slot).alias("bit")]


def _id_filter(wanted: DataFrame) -> Callable:
    """Drops most rows of other documents than ``wanted`` from an Arrow batch, and none of theirs.

    It is a bitmap of fixed size by hashed doc_id. The last two columns of the
    batch are those of ``_id_slot`` and are taken off.
    """
    bucket, bit = _id_slot()
    maps = wanted.select(bucket, bit).groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()
    known = np.zeros((max((row["bucket"] for row in maps), default=0) + 1, len(maps[0]["bits"]) if maps else 1), np.uint8)
    for row in maps:
        known[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)

    def keep(batch):
        import pyarrow as pa

        bucket, bit = (column.to_numpy(zero_copy_only=False) for column in batch.columns[-2:])
        hit = bucket < len(known)
        hit[hit] = known[bucket[hit], bit[hit] >> 3] >> (bit[hit] & 7) & 1
        return batch.select(range(batch.num_columns - 2)).filter(pa.array(hit))

    return keep


def _among(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those that a join with ``wanted`` by doc_id would drop, so that few are shuffled for it."""
    keep = _id_filter(wanted)
    return rows.select("*", *_id_slot()).mapInArrow(lambda batches: map(keep, batches), rows.schema)


def _sets_of(docs: DataFrame, wanted: DataFrame, width: int, sketch: np.ndarray, percent: int) -> DataFrame:
    """doc_id, the sorted set (``shingles``, binary) and its ``rarity_range`` of the documents in ``wanted``.

    Most other texts are left out before anything is shuffled; the join with
    ``wanted`` is exact.
    """
    keep = _id_filter(wanted)

    def compute(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in map(keep, batches):
            sets = [shingle_set(words, width) for words in text_words(batch.column(1))]
            ranges = np.array([rarity_range(s, sketch, percent) for s in sets], np.int32).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary()),
                                              pa.array(ranges[:, 0]), pa.array(ranges[:, 1])], ["doc_id", "shingles", "telling_to", "rare_to"])

    found = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text", *_id_slot())
    return found.mapInArrow(compute, "doc_id long, shingles binary, telling_to int, rare_to int").join(wanted, "doc_id")


def _group_links(rows, percent: int):
    """Links that connect what can be connected within one group (an Arrow table)."""
    import pyarrow as pa

    order = sorted(range(rows.num_rows), key=lambda i: (not rows["leads"][i].as_py(), rows["doc_id"][i].as_py()))
    ids = [rows["doc_id"][i].as_py() for i in order]
    sets = [np.frombuffer(rows["shingles"][i].as_py(), np.uint64) for i in order]
    part, found = list(range(len(ids))), []
    for i in range(len(ids)):
        for j in range(i):
            if part[i] != part[j] and ids[i] != ids[j] and linked(sets[i], sets[j], percent):
                found.append((ids[i], ids[j]))
                part = [part[j] if p == part[i] else p for p in part]
    return pa.table([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def _open_groups(pairs: DataFrame, percent: int) -> DataFrame:
    """Links between parts that aren't connected yet. ``pairs``: queries, members.

    A query is compared with the union of all members first, and with single
    members only if the union holds enough of its shingles.
    """

    def search(batches: Iterator) -> Iterator:
        import pyarrow as pa

        sets = lambda rows: [np.frombuffer(row["shingles"], np.uint64) for row in rows]
        for batch in batches:
            found = []
            for queries, members in zip(batch.column(0), batch.column(1)):
                queries, members = queries.as_py(), members.as_py()
                held = sets(members)
                union = np.unique(np.concatenate(held))
                for query, own in zip(queries, sets(queries)):
                    if len(np.intersect1d(own, union, assume_unique=True)) < _needed(len(own), percent):
                        continue
                    met = {query["component"]}
                    for member, other in zip(members, held):
                        if member["component"] not in met and linked(own, other, percent):
                            met.add(member["component"])
                            found.append((query["doc_id"], member["doc_id"]))
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return pairs.mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs``.

    ``component_id`` is the smallest doc_id that a document reaches by links,
    itself included. Words are lower-cased (A-Z). A document with fewer than
    ``width`` words has one shingle; null, empty and blank texts have none and
    link with nothing. doc_id identifies a document: repeated rows must agree.
    Other columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    docs = docs.select("doc_id", "text")
    summaries = _summaries(docs, width)
    sketch = _sketch(summaries)
    sets = summaries.where("block is null").select("doc_id", "n", "key_a", "key_b")
    # Of documents with equal sets the smallest id stands for all.
    classes = staged(sets.where("n > 0").groupBy("key_a", "key_b", "n").agg(F.min("doc_id").alias("doc_id")))

    def to_rare(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            sets = [shingle_set(words, width) for words in text_words(batch.column(1))]
            rare = [rare_first(s, sketch, percent) if len(s) else s for s in sets]
            own = np.repeat(np.arange(len(sets)), [len(r) for r in rare])
            if len(own):
                telling = np.concatenate([np.arange(len(r)) < _telling(len(s), percent) for r, s in zip(rare, sets)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(rare).view(np.int64)), batch.column(0).cast(pa.int64()).take(pa.array(own)),
                     pa.array(np.array([len(s) for s in sets], np.int64)[own]), pa.array(telling)],
                    ["shingle", "doc_id", "n", "telling"])

    def matched(rows: DataFrame) -> DataFrame:
        return rows.withColumn("df", F.count("*").over(Window.partitionBy("shingle"))).where("df > 1")

    shared = matched(docs.mapInArrow(to_rare, "shingle long, doc_id long, n long, telling boolean")).drop("df")
    shared = staged(matched(shared.join(classes.select("doc_id"), "doc_id", "left_semi")))
    enough = (shared.groupBy("doc_id", "n").agg(F.count("*").alias("matches"), F.max(F.struct("df", "shingle")).alias("f"),
                                                F.count_if("telling").alias("told"))
              .where(F.col("matches") >= _least_matches(F.col("n"), percent)))

    # A family is what shares its most common rare shingle; groups are slices of it.
    # Its leaders have the largest share of matches, as the text that others were copied from has.
    central = Window.partitionBy("shingle").orderBy(F.desc("share"), F.xxhash64("doc_id"))
    # A family of one slice is compared as a whole, and its members don't ask each other again.
    family = staged(enough.select("doc_id", "f.shingle", (F.col("matches") / F.col("n")).alias("share"),
                                  _room(F.col("n"), F.col("told"), percent).alias("room"),
                                  (F.col("f.df") <= GROUP).alias("whole"),
                                  F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("f.df") / GROUP)).alias("slice")))
    sliced = family.where("not whole")
    leaders = sliced.withColumn("place", F.row_number().over(central)).where(F.col("place") <= LEADERS).select("doc_id")
    members = staged(_sets_of(docs, family.drop("share"), width, sketch, percent))
    led = (sliced.select("shingle", "slice").distinct().join(
        _among(members.select("doc_id", "shingle", "shingles"), leaders).join(leaders, "doc_id"), "shingle")
        .select("doc_id", "shingles", "shingle", "slice", F.lit(True).alias("leads")))
    grouped = members.select("doc_id", "shingles", "shingle", "slice", F.lit(False).alias("leads")).unionByName(led)
    first_links = staged(grouped.groupBy("shingle", "slice").applyInArrow(
        lambda rows: _group_links(rows, percent), "a long, b long"))
    parts = connected_components(first_links)

    # Token-group matrix. The parts connected so far that are large are groups by
    # themselves, in slices; what else there is of a family is grouped together.
    limits = F.struct("room", "telling_to", "rare_to").alias("limits")
    placed = staged(members.select("doc_id", "shingle", "whole", limits).join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                    .withColumn("component", F.coalesce("component", "doc_id")))
    large = placed.groupBy("component").agg((F.count("*") >= GROUP).alias("large"))
    homes = staged(placed.join(large, "component").withColumn("home", F.when(F.col("large"), F.col("component"))
                                                              .otherwise(F.col("shingle"))).drop("shingle"))
    slices = homes.groupBy("large", "home").agg(F.ceil(F.count("*") / GROUP).alias("slices"))
    places = staged(homes.join(slices, ["large", "home"]).select("doc_id", "component", "whole", "limits", F.struct(
        "large", "home", F.pmod(F.xxhash64("doc_id"), F.col("slices")).alias("slice")).alias("group")))
    # Linked sets can spare some of their matches, so the most frequent shingles of each, which all similar
    # texts have, aren't asked for: of the common ones this drops no more than it drops of a set.
    spared = F.floor(_least_matches(F.col("n"), percent) / 2)
    frequent = Window.partitionBy("doc_id").orderBy(F.desc("df"), F.desc("shingle"))
    entries = (shared.join(places, "doc_id").withColumn("place", F.row_number().over(frequent)).where(F.col("place") > spared)
               .select("shingle", "doc_id", "n", "component", "whole", "limits", "group"))
    matrix = entries.groupBy("shingle", "group").agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.max("limits.room").alias("room"),
        F.max("limits.telling_to").alias("telling_to"), F.min("limits.rare_to").alias("rare_to"))
    # Each pair of groups once, the smaller parts asking; a large part has no links within
    # left to find, nor has a family that was compared as a whole.
    settled = (F.col("q.group.large") | F.col("q.whole")) & (F.col("q.group.large") == F.col("g.group.large")) & (
        F.col("q.group.home") == F.col("g.group.home"))
    # Sets with too many shingles of their own link with nothing of their size, however many similar ones there are.
    common_q = F.when(F.col("q.limits.telling_to") < F.col("g.rare_to"), F.col("q.limits.room")).otherwise(F.col("q.n"))
    common_g = F.when(F.col("g.telling_to") < F.col("q.limits.rare_to"), F.col("g.room")).otherwise(F.col("g.most"))
    fits = ((F.col("q.group") <= F.col("g.group")) & ~settled
            & (100 * F.col("q.n") >= percent * F.col("g.least")) & (100 * F.col("g.most") >= percent * F.col("q.n"))
            & ((100 + percent) * F.least(common_q, common_g) >= percent * (F.col("q.n") + F.col("g.least"))))
    candidates = staged(entries.alias("q").join(matrix.alias("g"), (F.col("q.shingle") == F.col("g.shingle")) & fits)
                        .groupBy("q.doc_id", "q.n", "q.component", F.col("q.group").alias("asking"), "g.group")
                        .agg(F.count("*").alias("matches"))
                        .where(F.col("matches") >= _least_matches(F.col("n"), percent) - spared)
                        .select("doc_id", "component", "asking", "group"))
    opened = staged(places.join(candidates.select("group").distinct(), "group").select("doc_id", "component", "group"))
    own_sets = _among(members.select("doc_id", "shingles"), opened.select("doc_id").union(candidates.select("doc_id")))
    row = F.struct("doc_id", "component", "shingles")
    contents = (opened.join(own_sets, "doc_id")
                .groupBy("group").agg(F.collect_list(row).alias("members")))
    queries = candidates.join(own_sets, "doc_id").groupBy("asking", "group").agg(F.collect_list(row).alias("queries"))
    links = first_links.unionByName(_open_groups(queries.join(contents, "group").select("queries", "members"), percent))

    joined = connected_components(links).withColumnRenamed("node", "doc_id")
    ends = classes.join(joined, "doc_id", "left").select(
        "key_a", "key_b", "n", F.coalesce("component", "doc_id").alias("component"))
    return (sets.join(ends, ["key_a", "key_b", "n"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
