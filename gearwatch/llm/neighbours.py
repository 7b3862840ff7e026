"""Quality by vote of the nearest labelled documents in a latent-semantic space.

Terms are pairs of neighbouring character kinds plus counts of repetition, so
that texts of any language share them.  A singular value decomposition of a
bounded labelled sample gives the space; the sample's vectors go to every task
and each document is compared with all of them, block by block.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from gearwatch.llm.batches import add_columns
from gearwatch.llm.fertility import repeated_lines, repeated_words
from gearwatch.llm.labelled import held_out, labelled_texts
from gearwatch.session import read_input

#: Most labelled documents that vote; 4,000 vectors of 48 numbers are under a megabyte.
MOST_LABELLED = 4_000
DIMENSIONS = 48
VOTERS = 15
THRESHOLD = 0.7
KINDS = 36
TERMS = KINDS * KINDS + 3


def _kinds() -> np.ndarray:
    """The kind of each byte: letters, then capital, digit, blank, line end, marks, other signs, non-ASCII."""
    table = np.full(256, 34, dtype=np.int64)
    table[128:] = 35
    table[97:123] = np.arange(26)
    table[65:91] = 26
    table[48:58] = 27
    for kind, chars in ((28, b" \t\r"), (29, b"\n"), (30, b".,;:"), (31, b"-'\""), (32, b"!?"), (33, b"|")):
        table[list(chars)] = kind
    return table


KIND_OF = _kinds()


def term_vector(text: str) -> np.ndarray:
    """Square roots of the terms' shares, which damp frequent terms."""
    raw = text.encode()
    kinds = KIND_OF[np.frombuffer(raw, dtype=np.uint8)]
    vector = np.zeros(TERMS, dtype=np.float32)
    if len(kinds) > 1:
        vector[:-3] = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS) / (len(kinds) - 1)
    words = raw.split()
    if words:
        vector[-3] = sum(a == b for a, b in zip(words, words[1:])) / len(words)
        vector[-2] = repeated_words(words) / len(words)
        vector[-1] = repeated_lines(raw) / (raw.count(b"\n") + 1)
    return np.sqrt(vector)


class QualityModel:
    """Term weights, projection and the labelled vectors."""

    def __init__(self, terms: np.ndarray, labels: np.ndarray):
        seen = (terms > 0).sum(axis=0)
        self.weights = (np.log((1 + len(terms)) / (1 + seen)) + 1).astype(np.float32)
        weighted = self._unit(terms * self.weights)
        values, vectors = np.linalg.eigh(weighted.T @ weighted)
        self.projection = vectors[:, np.argsort(-values)[:DIMENSIONS]].astype(np.float32)
        self.vectors = self._unit(weighted @ self.projection)
        self.labels = labels.astype(np.float32)

    @staticmethod
    def _unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows)), 1e-9)[:, None]

    def score(self, texts: list[str], block: int = 512) -> np.ndarray:
        """Similarity-weighted share of good neighbours; 0 for a text without words."""
        out = np.zeros(len(texts))
        for at in range(0, len(texts), block):
            part = texts[at:at + block]
            rows = self._unit(np.stack([term_vector(t) for t in part]) * self.weights)
            cosine = self._unit(rows @ self.projection) @ self.vectors.T
            k = min(VOTERS, cosine.shape[1])
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            closeness = np.maximum(np.take_along_axis(cosine, near, axis=1), 0) ** 8 + 1e-9
            out[at:at + block] = (closeness * self.labels[near]).sum(axis=1) / closeness.sum(axis=1)
            out[at:at + block][[not t.strip() for t in part]] = 0
        return np.clip(out, 0, 1)


def train_quality(spark: SparkSession, folder: str, most: int = MOST_LABELLED) -> QualityModel:
    """Learn from at most ``most`` labelled documents; without any, every text counts as good."""
    sample = labelled_texts(spark, folder, "quality", most).select("text", "label")
    rows = add_columns(sample, lambda: lambda texts: [[term_vector(t) for t in texts]], "terms array<float>").drop("text").toArrow().combine_chunks()
    if not rows.num_rows:
        return QualityModel(np.ones((1, TERMS), dtype=np.float32), np.ones(1))
    return QualityModel(rows["terms"].chunk(0).flatten().to_numpy().reshape(-1, TERMS), rows["label"].to_numpy())


def scorer(spark: SparkSession, model: QualityModel):
    """A function for tasks that scores texts and compares with the threshold."""
    shared = spark.sparkContext.broadcast(model)

    def make():
        def judge(texts):
            scores = shared.value.score(texts)
            return scores, (scores >= THRESHOLD).astype(np.int32)
        return judge
    return make


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` predicted to be of good quality, unchanged."""
    return add_columns(docs, scorer(docs.sparkSession, model), "score double, predicted int", keep=lambda _, good: good == 1)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and prediction of every document."""
    docs = read_input(spark, folder, "documents").select("doc_id", held_out().alias("held_out"), "text")
    return add_columns(docs, scorer(spark, train_quality(spark, folder)), "score double, predicted int").drop("text")
