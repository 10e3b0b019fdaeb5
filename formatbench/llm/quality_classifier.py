"""A quality score for every document from its nearest labelled neighbours.

A document becomes a vector of letter-pair frequencies and of how often its words
repeat. A truncated singular value decomposition of the labelled vectors gives a
latent space in which each document is compared with every labelled one. The most
similar of them vote for their labels, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The most labelled documents that a model holds; of more, those with the lowest hashes of their ids.
LABELLED = 4000
PAIRS = 1024
#: Repeated words are counted in stretches of so many, since longer texts repeat more of their words.
STRETCH = 100
LATENT = 48
NEIGHBOURS = 15
#: Similarities count with this power, so that close neighbours outweigh distant ones.
SHARPNESS = 8
#: Equal vectors may differ by so much in single-precision products.
ROUNDING = 1e-6
#: Documents compared with all labelled vectors at a time.
BLOCK = 512


@dataclass
class Model:
    projection: np.ndarray  # features by latent dimensions
    labelled: np.ndarray  # unit vectors, one a row
    labels: np.ndarray
    prior: float


def features(text: str | None) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs, and two figures on repeated words. An empty text has zeros.

    The figures are the share of words that equal the one before, and the mean
    share of repeated words in stretches that cover the whole text.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    pairs = np.bincount((data[:-1].astype(np.uint32) * 259 + data[1:]) * np.uint32(2654435761) >> np.uint32(22), minlength=PAIRS) if len(data) > 1 else np.zeros(PAIRS)
    words = (text or "").split()
    n, last = max(1, len(words)), max(0, len(words) - STRETCH)
    stretches = [words[min(start, last) : min(start, last) + STRETCH] for start in range(0, n, STRETCH)]
    repeated = sum(1 - len(set(stretch)) / len(stretch) for stretch in stretches if stretch) / len(stretches)
    repeats = (sum(map(eq, words, words[1:])) / n, repeated)
    return np.concatenate([np.sqrt(pairs / max(1, len(data) - 1)), repeats]).astype(np.float32)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def fit(labelled: DataFrame, label: str = "label", limit: int = LABELLED) -> Model:
    """A model from the rows of ``labelled``: ``doc_id, text`` and a label of 0 or 1; others are left out.

    At most ``limit`` rows reach the driver, as vectors.
    """
    width = PAIRS + 2

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [features(text.as_py()).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary()), batch.column("label").cast(pa.int32())], ["vector", "label"])

    rows = labelled.select("text", F.col(label).cast("int").alias("label")).where("label in (0, 1)").mapInArrow(vectors, "vector binary, label int").limit(limit).collect()
    if not rows:
        return Model(np.zeros((width, 1), np.float32), np.zeros((1, 1), np.float32), np.zeros(1), 0.5)
    table = np.frombuffer(b"".join(bytes(row.vector) for row in rows), np.float32).reshape(-1, width)
    _, axes = np.linalg.eigh(table.T.astype(np.float64) @ table)
    projection = axes[:, ::-1][:, :LATENT].astype(np.float32)
    labels = np.array([row.label for row in rows], np.float64)
    return Model(projection, unit(table @ projection), labels, float(labels.mean()))


def sample_labelled(docs: DataFrame, labels: DataFrame, learn: Column, label: str, limit: int = LABELLED) -> DataFrame:
    """``doc_id, text, label`` of at most ``limit`` labelled documents for which ``learn`` holds."""
    chosen = labels.where(learn & F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def vote(model: Model, vectors: np.ndarray) -> np.ndarray:
    """Shares of label 1 among the nearest labelled vectors; the labels' mean for a vector without neighbours.

    All that are as near as the last of the ``NEIGHBOURS`` vote too, so the order of rows decides nothing.
    """
    near = unit(vectors @ model.projection) @ model.labelled.T
    if not near.shape[1]:
        return np.full(len(near), model.prior)
    k = min(NEIGHBOURS, near.shape[1])
    last = np.partition(near, -k, axis=1)[:, -k]
    text, voter = np.nonzero(near >= np.maximum(last - ROUNDING, 0)[:, None])
    weights = near[text, voter].astype(np.float64) ** SHARPNESS
    total, good = (np.bincount(text, votes, len(near)) for votes in (weights, weights * model.labels[voter]))
    return np.where(total > 0, good / np.where(total > 0, total, 1), model.prior)


def score(docs: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """``docs`` with the score of every text, 0 to 1, in ``column``, which replaces one of that name."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [name for name in docs.columns if name != column]
    at = kept.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                values = vote(shared.value, np.stack([features(text.as_py()) for text in block.column(at)]))
                yield pa.RecordBatch.from_arrays([*block.columns, pa.array(values, pa.float64())], [*kept, column])

    chosen = docs.select(*[F.col(f"`{name}`") for name in kept])
    return chosen.mapInArrow(scored, T.StructType([*chosen.schema.fields, T.StructField(column, T.DoubleType())]))
