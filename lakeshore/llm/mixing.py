"""Mix sources to target sizes by fitting token budgets exactly.

Documents are counted by source and exact length. What a source still lacks
after whole passes over it is chosen as "so many documents of each length":
a seeded draw covers the budget up to a small remainder, and a bounded
knapsack over the counts that are left closes the remainder. Documents are
then picked by a seeded hash within their length, so the same input always
gives the same mix. Only the counts, never the documents, are gathered.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import staged
from lakeshore.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
SEED = 17
#: Words left open for the knapsack, at most; its table has one row per length.
KNAPSACK_WORDS = 4096
#: Slices of a length's documents; only one slice per length needs an order.
SLICES = 512


def word_count(text: Column) -> Column:
    """Number of words; a word is a run free of spaces and control white space."""
    return F.when(text.isNull(), F.lit(0)).otherwise(
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   total_share: float = TOTAL_SHARE, most: int = MOST_REPEATS) -> DataFrame:
    """``target`` of each source from its ``source_size``.

    Sources in code-point order, null last, get the weights in turn and share
    ``total_share`` of all words. No target exceeds ``most`` times its source;
    what is cut off is shared again by weight among the others. ``sizes`` has
    one row per source.
    """
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    cycle = F.array(*map(F.lit, weights))
    # Sources reach their limit in order of size per weight: the first k are
    # full once the level that the rest would get lies above their own ratio.
    filling = Window.orderBy("ratio", F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * F.lit(total_share)
             - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(after)
    return (
        sizes.withColumn("weight", F.element_at(cycle, (F.row_number().over(ordered) - 1) % len(weights) + 1))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("place", F.row_number().over(filling))
        .withColumn("level", level)
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("place", "level")))
                    .over(everything)["level"])
        .withColumn("target", F.when(F.col("level").isNull(), F.col("limit"))
                    .otherwise(F.least("limit", F.col("level") * F.col("weight"))))
        .select("source", "source_size", "target")
    )


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int) -> np.ndarray:
    """How many documents of each length to take so that they sum to ``budget``.

    ``lengths`` are distinct and positive. The sum is exact whenever the
    knapsack can close the rest. Above half of all words it chooses what to
    leave out, so that there is always plenty to choose from.
    """
    rng = np.random.default_rng(seed)
    total = int(lengths @ counts)
    if budget >= total:
        return counts.copy()
    if budget > total / 2:
        return counts - fit_budget(lengths, counts, total - budget, seed)
    open_words = min(KNAPSACK_WORDS, budget)
    share = max(0.0, (budget - open_words) / total)
    take = np.floor(counts * share + rng.random(len(counts))).astype(np.int64)
    take = np.minimum(take, counts)
    rest = budget - int(lengths @ take)
    for i in np.argsort(-lengths, kind="stable"):  # give back or add, longest first, until little is open
        if rest < 0:
            back = min(int(take[i]), -(rest // int(lengths[i])))
            take[i] -= back
            rest += back * int(lengths[i])
        elif rest > open_words:
            more = min(int(counts[i] - take[i]), (rest - open_words) // int(lengths[i]))
            take[i] += more
            rest -= more * int(lengths[i])
    take += _bounded_knapsack(lengths, counts - take, rest)
    return take


def _bounded_knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Counts whose lengths sum to the greatest reachable value up to ``budget``."""
    take = np.zeros(len(lengths), np.int64)
    usable = [i for i in range(len(lengths)) if counts[i] and lengths[i] <= budget]
    reached = np.zeros(budget + 1, bool)
    reached[0] = True
    by = np.full(budget + 1, -1)       # item that first reached a sum
    for i in usable:
        length, left = int(lengths[i]), int(min(counts[i], budget // lengths[i]))
        newest = reached
        for _ in range(left):
            grown = np.zeros_like(reached)
            grown[length:] = newest[:-length]
            newest = grown & ~reached
            if not newest.any():
                break
            reached = reached | newest
            by[newest] = i
        if reached[budget]:
            break
    at = int(np.flatnonzero(reached)[-1])
    while at:
        take[by[at]] += 1
        at -= int(lengths[by[at]])
    return take


def mix_to_targets(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most: int = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """Per row of ``docs``: doc_id, source, size, source_size, target, copies, taken.

    ``copies`` is how often the mix repeats the document (0 to ``most``) and
    ``taken`` = copies * size. Null texts and texts without words have size 0
    and are never taken. Repeated rows are separate documents; other columns
    are ignored. An empty table gives an empty result.
    """
    key = F.xxhash64(F.lit(seed), "doc_id")
    sized = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
                   .withColumn("draw", key))
    slot = F.pmod(F.col("draw"), F.lit(SLICES)).cast("int")
    counts = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    targets = source_targets(counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")),
                             weights, total_share, most)

    def fit(pdf):
        import pandas as pd

        total, target = int(pdf["source_size"].iloc[0]), float(pdf["target"].iloc[0])
        words = pdf[pdf["size"] > 0].sort_values("size")
        lengths, n = words["size"].to_numpy(np.int64), words["n"].to_numpy(np.int64)
        passes = min(most, int(target // total)) if total else 0
        extra = fit_budget(lengths, n, round(target) - passes * total, seed) if passes < most else n * 0
        return pd.DataFrame({"source": words["source"], "size": lengths, "passes": passes, "extra": extra,
                             "source_size": total, "target": target})

    targets = staged(targets)
    plan = (counts.alias("c").join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
            .select("c.source", "size", "n", "source_size", "target")
            .groupBy("source").applyInPandas(fit, "source string, size long, passes int, extra long, "
                                                  "source_size long, target double"))
    # Whole slices of a length are taken in turn; the slice where its count
    # runs out is ordered by the seeded hash.
    running = Window.partitionBy("source", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slices = (sized.groupBy("source", "size", slot.alias("slot")).agg(F.count("*").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(running), F.lit(0))))
    cut = staged(slices.alias("s").join(plan.alias("p"), F.col("s.source").eqNullSafe(F.col("p.source"))
                                        & (F.col("s.size") == F.col("p.size")))
                 .select("s.source", "s.size", "slot", "passes",
                         F.greatest(F.lit(0), F.least("n", F.col("extra") - F.col("before"))).alias("quota"), "n"))
    rows = sized.withColumn("slot", slot)
    return _with_copies(rows, cut, targets)


def _with_copies(rows: DataFrame, cut: DataFrame, targets: DataFrame) -> DataFrame:
    same = (F.col("r.source").eqNullSafe(F.col("c.source")) & (F.col("r.size") == F.col("c.size"))
            & (F.col("r.slot") == F.col("c.slot")))
    joined = rows.alias("r").join(cut.alias("c"), same, "left").select(
        "r.*", F.coalesce("passes", F.lit(0)).alias("passes"), F.coalesce("quota", F.lit(0)).alias("quota"), "n")
    partly = (F.col("quota") > 0) & (F.col("quota") < F.col("n"))
    rank = F.row_number().over(Window.partitionBy("source", "size", "slot").orderBy("draw", "doc_id"))
    settled = joined.where(~F.coalesce(partly, F.lit(False))).withColumn("extra", (F.col("quota") > 0).cast("int"))
    ranked = joined.where(partly).withColumn("extra", (rank <= F.col("quota")).cast("int"))
    copies = F.col("passes") + F.col("extra")
    chosen = settled.unionByName(ranked).select("doc_id", "source", "size", copies.alias("copies"))
    return (chosen.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                    "d.source", "copies"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents: how many words of each the mix takes."""
    return mix_to_targets(read_table(spark, tables_dir, "documents"))
