"""Standing of every page, title or user in a network of links.

A node passes DAMPING of its standing on to the nodes it links to, in equal
parts, and every node gets the same small share besides. The standing is the
fixed point of that rule. It is found by repeating the rule as one join and one
aggregate, until the rule changes no score by more than the tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakeshore.session import checkpoint_root, shared_work_dir
from lakeshore.sources.staging import stage_parquet

DAMPING = 0.85


def link_authority(links: DataFrame, nodes: DataFrame | None = None, damping: float = DAMPING,
                   tolerance: float = 3e-4) -> DataFrame:
    """node, linked_from and score of every node of ``links``, and of ``nodes``.

    ``links`` has two columns, from and to; repeated links count once, and
    links with a null end or from a node to itself don't count. ``nodes`` may add
    nodes without links. Scores sum to 1 and are off by a share of about twice
    ``tolerance`` at most. Nodes that link nowhere pass their share on to all.
    No links and no nodes give no rows.

    Without the shares of nodes that link nowhere, all scores are smaller by the
    same factor. So the rule leaves those shares out, gives every node 1 besides
    what links bring it, and the result is scaled to sum to 1.
    """
    spark = links.sparkSession
    checkpoint_root(spark)
    source, target = links.columns
    links = links.select(F.col(source).alias("node"), F.col(target).alias("to"))
    known = links.select("node").unionByName(links.select(F.col("to").alias("node")))
    if nodes is not None:
        known = known.unionByName(nodes.select(F.col(nodes.columns[0]).alias("node")))
    links = links.where("node IS NOT NULL AND to IS NOT NULL AND node != to").distinct()
    # Links are dealt out by where they start, as the scores they carry are; the layout outlives the checkpoint.
    leaving = links.groupBy("node").agg(F.count("*").alias("n_links"))
    links = links.join(leaving, "node").select("node", "to", (damping / F.col("n_links")).alias("share")).repartition("node").checkpoint()
    arriving = links.groupBy(F.col("to").alias("node")).agg(F.count("*").alias("linked_from"))
    known = (known.where("node IS NOT NULL").distinct().join(arriving, "node", "left")
             .select("node", F.coalesce("linked_from", F.lit(0)).alias("linked_from")).repartition("node").checkpoint())

    scores = known.select("node", F.lit(1.0).alias("score"))
    while True:
        brought = links.join(scores, "node").groupBy(F.col("to").alias("node")).agg(F.sum(F.col("share") * F.col("score")).alias("brought"))
        totals = Observation()
        scores = stage_parquet(scores.join(brought, "node", "left").select(
            "node", "score", (1 + F.coalesce("brought", F.lit(0.0))).alias("after")).observe(
                totals, F.count("*").alias("n"), F.sum("score").alias("before"), F.sum("after").alias("after"),
                F.max(F.abs(F.col("after") - F.col("score"))).alias("change")), shared_work_dir(spark))
        found = totals.get
        # No score can be off by a larger share than the largest change, as every score gets 1 in each step.
        if not found["n"] or found["change"] <= tolerance:
            break
        # Scaled so that the next step keeps the sum, which it would otherwise approach slowly.
        scale = found["n"] / (found["before"] + found["n"] - found["after"])
        scores = scores.select("node", (F.col("after") * scale).alias("score"))
    total = found["after"] or 1.0
    return known.join(scores, "node").select("node", "linked_from", (F.col("after") / total).alias("score"))
