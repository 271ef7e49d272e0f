"""Grade how toxic documents are, by cumulative-link ordinal regression.

One weight per word feature serves all grades; only the thresholds between grades differ:
P(grade >= k) = sigmoid(score - threshold k). The expected grade is the sum of these.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18
GRADES = 3
_EDGES = b".,;:!?\"'()[]*"


def features(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashed words of a text, without case and outer punctuation."""
    words = {w.strip(_EDGES) for w in (text or b"").lower().split()} - {b""}
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64) % np.uint64(FEATURES)).astype(np.int32)


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, found: np.ndarray) -> np.ndarray:
        """P(grade >= 1), P(grade >= 2), ... of a document with the ``found`` features."""
        return _sigmoid(self.weights[found].sum(dtype=np.float64) - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def severity_grades(docs: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Grades 0 to GRADES from yes-or-no flags.

    Clean documents get 0. Flagged ones are ranked by the share of their words that are typical
    of flagged documents, and split into equal grades from 1 up.
    """
    held = lambda which: np.bincount(np.concatenate([docs[i] for i in which] or [np.empty(0, np.int32)]), minlength=FEATURES)
    bad, good = held(np.flatnonzero(toxic)), held(np.flatnonzero(~toxic))
    odds = np.log((bad + 0.5) / (toxic.sum() + 1)) - np.log((good + 0.5) / ((~toxic).sum() + 1))
    typical = (odds > 2) & (bad >= 5)
    share = np.array([typical[d].mean() if len(d) else 0 for d in docs])
    grades = np.zeros(len(docs), np.int64)
    flagged = np.flatnonzero(toxic)
    grades[flagged[np.argsort(share[flagged], kind="stable")]] = 1 + np.arange(len(flagged)) * GRADES // max(1, len(flagged))
    return grades


def contrast(docs: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """For each feature, by how many standard errors its share differs between toxic and clean documents."""
    held = lambda which: np.bincount(np.concatenate([docs[i] for i in which] or [np.empty(0, np.int32)]), minlength=FEATURES)
    bad, good = held(np.flatnonzero(toxic)), held(np.flatnonzero(~toxic))
    n, m = toxic.sum() + 1, (~toxic).sum() + 1
    both = (bad + good + 1) / (n + m)
    return ((bad + 0.5) / n - (good + 0.5) / m) / np.sqrt(both * (1 - both).clip(1e-9) * (1 / n + 1 / m))


def fit(docs: list[np.ndarray], grades: np.ndarray, clear: float = 3.0, decay: float = 1e-3, steps: int = 300) -> OrdinalModel:
    """Maximum likelihood with weight decay.

    Only features whose ``contrast`` is at least ``clear`` take part, each scaled by it: chance
    words of long documents would otherwise drown the telling ones.
    """
    model = OrdinalModel(np.zeros(FEATURES), np.linspace(1, 2, GRADES))
    if not len(docs) or not grades.any():
        model.thresholds += 20  # nothing toxic to learn from
        return model
    row = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    col = np.concatenate(docs)
    scale = contrast(docs, grades > 0)
    keep = np.abs(scale[col]) >= clear
    row, col = row[keep], col[keep]
    used, col = np.unique(col, return_inverse=True)
    scale = np.abs(scale[used])
    x = np.zeros(len(used) + GRADES)  # weights, then thresholds
    x[-GRADES:] = model.thresholds
    m, v = np.zeros_like(x), np.zeros_like(x)
    at = np.arange(len(docs))
    for step in range(1, steps + 1):
        score = np.bincount(row, (x[:len(used)] * scale)[col], len(docs))
        above = np.c_[np.ones(len(docs)), _sigmoid(score[:, None] - np.sort(x[-GRADES:])), np.zeros(len(docs))]
        low, high = above[at, grades], above[at, grades + 1]
        p = np.maximum(low - high, 1e-9)
        slope = (low + high - 1) / len(docs)
        g = np.zeros_like(x)
        g[:len(used)] = np.bincount(col, slope[row], len(used)) * scale + decay * x[:len(used)]
        for k in range(1, GRADES + 1):
            f = above[:, k] * (1 - above[:, k])
            g[len(used) + k - 1] = (np.where(grades == k, f / p, 0) - np.where(grades == k - 1, f / p, 0)).mean()
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        x -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        x[-GRADES:] = np.sort(x[-GRADES:])
    model.weights[used] = x[:-GRADES] * scale
    model.thresholds = x[-GRADES:]
    return model


def train(docs: DataFrame, labels: DataFrame, sample: int = 20_000, doc_id: str = "doc_id", text: str = "text") -> OrdinalModel:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their id."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t).tobytes() for t in batch.column(0).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], ["found", "toxic"])

    chosen = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select(F.col("doc_id").alias("__id"), F.col("toxic").cast("int").alias("__toxic"))
              .orderBy(F.xxhash64("__id"), "__id").limit(sample))
    rows = (docs.join(chosen, F.col(doc_id) == F.col("__id")).select(text, "__toxic")
            .mapInArrow(extract, "found binary, toxic int").toArrow())
    found = [np.frombuffer(x, np.int32) for x in rows["found"].to_pylist()]
    return fit(found, severity_grades(found, rows["toxic"].to_numpy() == 1))


def grade_toxicity(docs: DataFrame, model: OrdinalModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, expected_severity, severity, toxic) for each row of ``docs``.

    ``expected_severity`` runs from 0 to 3, ``severity`` is the highest grade that is more likely
    reached than not, and ``toxic`` says that it is at least 1. Null and empty texts have no words
    and so the score of a text that says nothing.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = np.array([model.at_least(features(t)) for t in batch.column(1).cast(pa.binary()).to_pylist()]).reshape(-1, GRADES)
            grade = (p > 0.5).sum(1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(p.sum(1)), pa.array(grade), pa.array(grade > 0)],
                                             ["doc_id", "expected_severity", "severity", "toxic"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), text).mapInArrow(
        score, "doc_id long, expected_severity double, severity int, toxic boolean")
