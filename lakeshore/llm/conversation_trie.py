"""The prefix trie of conversations: which openings they share, and what sharing saves.

Every prefix of a conversation has a digest. A count-min sketch of these
digests proves for most prefixes that only one conversation has them: their
part of the trie is a plain path, written where the conversation is. Only
prefixes that may be shared are shuffled and grouped exactly, as digests and
sizes without texts.

Of the conversations that share a node, the one with the smallest conv_id owns
it. A conversation owns its path from some depth on, so what a node's subtree
holds is the sum of what each of its conversations says about its own path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import bound_batches, staged

#: Rows of the sketch, and counters in each. Each task holds and sends so many bytes at most.
#: With many more prefixes than counters the sketch proves less, and more digests are shuffled.
SKETCH_ROWS, SKETCH_COUNTERS = 2, 1 << 22
_BLOCK = 1 << 16
PATH_SCHEMA = "conv_id long, prefixes array<binary>, bytes array<long>"


def gather_turns(turns: DataFrame) -> DataFrame:
    """conv_id and ``turns``, an array of (role, text), from one row per turn.

    Turns are ordered by ``turn``, null first, and equal ones by role and text.
    A null role or text is empty.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    return whole.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))


def _paths(batches: Iterator) -> Iterator:
    """The digest of each prefix but the empty one, and the UTF-8 bytes of the texts of every prefix."""
    import pyarrow as pa

    for batch in batches:
        prefixes, sizes = [], []
        for turns in batch.column(1).to_pylist():
            digest, own, lengths = b"", [], [0]
            for turn in turns or []:
                role, text = ((turn or {}).get(part) or "" for part in ("role", "text"))
                role, text = role.encode(), text.encode()
                # The role's length keeps (ab, c) apart from (a, bc).
                digest = hashlib.blake2b(digest + len(role).to_bytes(8, "big") + role + text, digest_size=16).digest()
                own.append(digest)
                lengths.append(lengths[-1] + len(text))
            prefixes.append(own)
            sizes.append(lengths)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), pa.array(prefixes, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))],
            ["conv_id", "prefixes", "bytes"])


def _counters(prefixes, counters: int) -> np.ndarray:
    """The counter of every digest, one row for each row of the sketch."""
    values = np.frombuffer(b"".join(prefixes.flatten().to_pylist()), np.uint64).reshape(-1, SKETCH_ROWS)
    return (values % np.uint64(counters)).astype(np.int64).T


def shared_counters(paths: DataFrame, counters: int) -> np.ndarray:
    """A count-min sketch of all prefixes, reduced to where it counts more than one."""
    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        # Counters stop at 2: more than one is all that matters.
        sketch = np.zeros((SKETCH_ROWS, -(-counters // _BLOCK) * _BLOCK), np.uint8)
        for batch in batches:
            for row, places in zip(sketch, _counters(batch.column(0), counters)):
                places, times = np.unique(places, return_counts=True)
                row[places] = np.minimum(row[places] + np.minimum(times, 2), 2)
        blocks = sketch.reshape(-1, _BLOCK)
        for k in np.flatnonzero(blocks.any(1)):
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([blocks[k].tobytes()])], ["block", "counts"])

    def add(batches: Iterator) -> Iterator:
        import pyarrow as pa

        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts = np.frombuffer(counts, np.uint8)
                sums[block] = np.minimum(sums[block] + counts, 2) if block in sums else counts
        for block, counts in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int32()), pa.array([np.packbits(counts > 1).tobytes()])], ["block", "shared"])

    parts = paths.select("prefixes").mapInArrow(count, "block int, counts binary")
    shared = np.zeros((SKETCH_ROWS * -(-counters // _BLOCK), _BLOCK // 8), np.uint8)
    for row in parts.repartition("block").mapInArrow(add, "block int, shared binary").collect():    # of a fixed size
        shared[row["block"]] = np.frombuffer(row["shared"], np.uint8)
    return shared.reshape(SKETCH_ROWS, -1)


def screened(paths: DataFrame, counters: int = SKETCH_COUNTERS) -> DataFrame:
    """``paths`` with ``n_open``: how many of a conversation's turns may be shared.

    The first prefix that a counter proves to be the only one ends them: longer
    prefixes of the same conversation can't be shared either.
    """
    shared = shared_counters(paths, counters)

    def screen(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            prefixes = batch.column(1)
            places = _counters(prefixes, counters)
            maybe = np.ones(places.shape[1], bool)
            for bits, own in zip(shared, places):
                maybe &= (bits[own >> 3] >> (7 - (own & 7)).astype(np.uint8) & 1).astype(bool)
            ends = np.concatenate(([0], np.cumsum(prefixes.value_lengths().to_numpy())))
            alone = np.append(np.flatnonzero(~maybe), len(maybe))
            first_alone = alone[np.searchsorted(alone, ends[:-1])]
            n_open = np.minimum(first_alone, ends[1:]) - ends[:-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(n_open.astype(np.int32))],
                                             ["conv_id", "prefixes", "bytes", "n_open"])

    return paths.mapInArrow(screen, PATH_SCHEMA + ", n_open int")


def _ends(paths: DataFrame) -> DataFrame:
    """For each shared node where conversations end: the SHA-256 of their ids, ascending and joined by commas.

    Ids are joined in blocks of neighbouring ids, and the blocks stream through
    the hash one after another, so a node may have any number of ends.
    """
    def digest(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def done(node, sha):
            return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([sha.hexdigest()])], ["prefix", "ends_sha256"])

        node = sha = None
        for batch in batches:
            for prefix, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if prefix == node:
                    sha.update(b",")
                else:
                    if sha:
                        yield done(node, sha)
                    node, sha = prefix, hashlib.sha256()
                sha.update(ids.encode())
        if sha:
            yield done(node, sha)

    ended = paths.where("n_open = n_turns").select(F.col("node")[F.col("n_turns")].alias("prefix"), "conv_id")
    blocks = ended.groupBy("prefix", F.shiftright("conv_id", 16).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return blocks.repartition("prefix").sortWithinPartitions("prefix", "block").select("prefix", "ids").mapInArrow(
        digest, "prefix binary, ends_sha256 string")


def conversation_trie(conversations: DataFrame, counters: int = SKETCH_COUNTERS) -> DataFrame:
    """One row for each distinct sequence of first turns (role, text), the empty one included.

    ``conversations`` has conv_id and ``turns``, an array of (role, text); see
    ``gather_turns``. Nodes are named by their smallest conv_id and their depth:

    * ``parent_conv_id``: the name of the node one turn shorter, null for the root;
    * ``n_convs``: conversations that start with this sequence;
    * ``n_children``, ``n_leaves``: nodes one turn longer, and nodes of the subtree
      without any (the node itself counts);
    * ``saved_tokens``: bytes of text that the subtree stores once instead of once
      for each conversation;
    * ``ends_sha256``: of the conv_ids that end here, ascending, joined by commas.

    Null turns, roles and texts are empty; a null array has no turns. Rows
    without conv_id take no part. Of rows with equal conv_id one is taken, always
    the same. An empty table has no nodes, not even a root. Other columns are ignored.
    """
    bound_batches(conversations.sparkSession)
    paths = staged(conversations.where("conv_id IS NOT NULL").select("conv_id", "turns").mapInArrow(_paths, PATH_SCHEMA)
                   .groupBy("conv_id").agg(F.max(F.struct("prefixes", "bytes")).alias("path")).select("conv_id", "path.*"))
    # node[d] is the prefix of d turns, bytes[d] the size of all its texts.
    paths = staged(screened(paths, counters).select(
        "conv_id", F.size("prefixes").alias("n_turns"), "n_open",
        F.concat(F.array(F.lit(b"")), F.slice("prefixes", 1, F.col("n_open"))).alias("node"),
        F.slice("bytes", 1, F.col("n_open") + 1).alias("bytes")))

    open_nodes = paths.select("conv_id", "n_turns", F.posexplode("node").alias("depth", "prefix"))
    nodes = staged(open_nodes.groupBy("prefix").agg(
        F.min("conv_id").alias("owner"), F.min("depth").alias("depth"), F.max(F.col("n_turns") > F.col("depth")).alias("goes_on")))
    owned = nodes.groupBy(F.col("owner").alias("conv_id")).agg(
        F.min("depth").alias("owned_from"), F.max_by("goes_on", "depth").alias("goes_on"))
    has_tail = F.col("n_open") < F.col("n_turns")
    # A conversation without a node of its own is a copy, or owns its tail only.
    walked = paths.join(owned, "conv_id", "left").withColumn("owned_from", F.coalesce("owned_from", F.col("n_open") + 1)).withColumn(
        "is_leaf", has_tail | ~F.coalesce("goes_on", F.lit(True)))
    root = nodes.where("depth = 0").select("owner").first()
    above = F.when(F.col("owned_from").between(2, F.col("n_open") + 1), F.get("node", F.col("owned_from") - 1))
    walked = staged(walked.withColumn("above", above).join(
        nodes.where("depth > 0").select(F.col("prefix").alias("above"), F.col("owner").alias("above_owner")), "above", "left")
        .withColumn("above_owner", F.when(F.col("owned_from") == 1, F.lit(root["owner"] if root else None)).otherwise(F.col("above_owner")))
        .select("conv_id", "n_turns", "n_open", "node", "bytes", "owned_from", "is_leaf", "above_owner"))

    def parent(conv_id, depth, owned_from, above_owner):
        return F.when(depth > owned_from, conv_id).when(depth > 0, above_owner)

    # What the path holds between this node's parent and the first node of the conversation's own is stored elsewhere.
    saved = F.greatest(F.lit(0), F.get("bytes", F.col("owned_from") - 1) - F.get("bytes", F.greatest(F.col("depth") - 1, F.lit(0))))
    spread = walked.select("*", F.posexplode("node").alias("depth", "prefix"))
    found = spread.groupBy("prefix").agg(
        F.min(F.struct("conv_id", "depth", "owned_from", "above_owner")).alias("first"),
        F.count("*").alias("n_convs"),
        F.count_if((F.col("owned_from") <= F.col("depth") + 1) & (F.col("depth") < F.col("n_turns"))).alias("n_children"),
        F.count_if("is_leaf").alias("n_leaves"),
        F.sum(F.when(F.col("owned_from") > 0, saved).otherwise(0)).alias("saved_tokens"))
    first = F.col("first")
    empty = hashlib.sha256().hexdigest()
    shared = found.join(_ends(walked), "prefix", "left").select(
        first["conv_id"].alias("conv_id"), first["depth"].cast("long").alias("depth"),
        parent(first["conv_id"], first["depth"], first["owned_from"], first["above_owner"]).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(empty)).alias("ends_sha256"))
    one, is_end = F.lit(1).cast("long"), F.col("depth") == F.col("n_turns")
    tails = walked.where(has_tail).withColumn("depth", F.explode(F.sequence(F.col("n_open") + 1, "n_turns"))).select(
        "conv_id", F.col("depth").cast("long").alias("depth"),
        parent(F.col("conv_id"), F.col("depth"), F.col("owned_from"), F.col("above_owner")).alias("parent_conv_id"),
        one.alias("n_convs"), F.when(is_end, 0).otherwise(1).cast("long").alias("n_children"), one.alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.when(is_end, F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(empty).alias("ends_sha256"))
    return shared.unionByName(tails)
