"""From raw documents to packed training sequences.

Each stage takes what the one before it kept. Between stages the documents are
written to the session's shared checkpoint folder, so a lost executor costs
no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import staged
from lakeshore.llm.mixing import mix_to_targets
from lakeshore.llm.near_duplicates import near_duplicates
from lakeshore.llm.packing import default_ranks, pack_documents
from lakeshore.llm.pii import sanitise
from lakeshore.llm.quality_lines import good_documents, train_field
from lakeshore.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; the line labels are learned from ``labels``."""
    return good_documents(docs, train_field(docs, read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id.

    A row without doc_id can't be told apart and stays.
    """
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with personal data replaced by its kind, and ``n_chars`` to match."""
    length = F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text"))
    return sanitise(docs).withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once or twice.

    Rows with the same doc_id are taken equally often.
    """
    copies = mix_to_targets(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    taken = docs.alias("d").join(copies.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")))
    return taken.select("d.*", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack_documents(docs, default_ranks())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
