"""Text quality from compressed sizes.

Text that looks like known good text compresses better with a dictionary
built from good text, and bad text with one built from bad text. The
difference of the two sizes, relative to the plain size, is calibrated to the
chance that a labelled document of that kind is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import bound_batches, held_out
from lakeshore.sources.tables import read_table

#: Labelled documents that the classifier is fitted to, at most.
TRAINING_DOCUMENTS = 6000
DICTIONARY_BYTES = 112 << 10
#: Texts are compressed in pieces of this size, so that a long text is judged
#: against the dictionaries throughout and not against its own beginning.
PIECE_BYTES = 2048
FOLDS = 5
THRESHOLD = 0.3
SCORE_SCHEMA = "doc_id long, held_out boolean, score double, predicted int"


@dataclass
class CompressionClassifier:
    """Dictionaries of good and bad text, and the line from size difference to log-odds."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    offset: float = 0.0

    def compressors(self) -> tuple:
        import zstandard

        made = []
        for content in (self.good, self.bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=3)
            made.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False,
                                                 write_checksum=False, write_dict_id=False))
        return tuple(made)

    def probability(self, difference: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * difference + self.offset, -30, 30)))


def size_difference(text: str | None, good, bad) -> float:
    """What the good dictionary saves over the bad one per byte of text; 0 for an empty text.

    Dividing by the plain size keeps endlessly repeated words, which compress
    to nothing with either dictionary, near 0 and so below ordinary prose.
    """
    data = (text or "").encode()
    with_good = with_bad = 0
    for start in range(0, len(data), PIECE_BYTES):
        piece = data[start:start + PIECE_BYTES]
        with_good += len(good.compress(piece))
        with_bad += len(bad.compress(piece))
    return (with_bad - with_good) / max(1, len(data))


def build_dictionary(texts: list[str]) -> bytes:
    """A dictionary of pieces spread evenly over ``texts``, the most typical last."""
    import zstandard

    pieces = [data[i:i + PIECE_BYTES] for data in map(str.encode, texts) for i in range(0, len(data), PIECE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:     # too little text to train on: the text itself serves as dictionary
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def fit_classifier(texts: list[str], labels: list[int]) -> CompressionClassifier:
    """Dictionaries from every other text of each label, calibration on the rest.

    Without texts of both labels every document gets the share of label 1
    (1 if there are no labels).
    """
    sides = {label: [text or "" for text, own in zip(texts, labels, strict=True) if own == label] for label in (0, 1)}
    if min(map(len, sides.values())) < 2:
        return CompressionClassifier(b"", b"", 0.0, -30.0 if sides[0] and not sides[1] else 30.0)
    model = CompressionClassifier(build_dictionary(sides[1][::2]), build_dictionary(sides[0][::2]))
    good, bad = model.compressors()
    rest = [(size_difference(text, good, bad), label) for label in (0, 1) for text in sides[label][1::2]]
    x, y = np.array(rest).T
    # Logistic regression by Newton's method; the small penalty keeps separable labels finite.
    design, weights = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    penalty = np.diag([1e-3, 1e-3])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - chance) - penalty @ weights
        step = np.linalg.solve(design.T @ (design * (chance * (1 - chance))[:, None]) + penalty, slope)
        weights += np.clip(step, -50, 50)
        if np.abs(step).max() < 1e-8:
            break
    model.slope, model.offset = map(float, weights)
    return model


def train_classifier(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS,
                     folds: int = FOLDS) -> CompressionClassifier:
    """Fit to at most ``most`` labelled documents, none of them held out."""
    known = labels.where(~held_out("doc_id", folds) & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", "quality").toArrow()
    rows = rows.sort_by("doc_id")
    return fit_classifier(rows["text"].to_pylist(), rows["quality"].to_pylist())


def score_quality(docs: DataFrame, model: CompressionClassifier, folds: int = FOLDS,
                  threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: held_out, score (0 to 1) and predicted (0 or 1).

    Null and empty texts get the score of a text that fits both dictionaries
    equally. Repeated rows are scored alike and other columns are ignored.
    """
    bound_batches(docs.sparkSession)

    def score(batches: Iterator) -> Iterator:
        import pyarrow as pa

        good, bad = model.compressors() if model.good else (None, None)
        for batch in batches:
            texts = batch.column(2).to_pylist() if good else [""] * len(batch)
            chance = model.probability(np.array([size_difference(text, good, bad) for text in texts]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), batch.column(1), pa.array(chance),
                 pa.array((chance >= threshold).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    return docs.select("doc_id", held_out("doc_id", folds).alias("held_out"), "text").mapInArrow(score, SCORE_SCHEMA)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    return score_quality(docs, train_classifier(docs, read_table(spark, tables_dir, "labels")))
