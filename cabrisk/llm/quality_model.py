"""Scores the quality of texts with a support vector machine over naive Bayes features.

Words are reduced to their shape: runs of small letters, capitals and digits, and
the marks as they are.  Whether a text has an n-gram of shapes is a feature, scaled
by how much likelier good texts are to have it than bad ones.  A linear model with
hinge loss is fitted to these by dual coordinate descent, and its margin becomes a
probability on texts that the model was not fitted on.

The model is fitted on at most SAMPLE labelled texts, drawn by a hash of their id;
scoring reads every text whole.  A null text is empty and gets a score like any
other.  Without labels of both kinds, every score is the share of good texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most labelled texts the model is fitted on.
SAMPLE = 8000
#: Features, and the longest n-gram.
BUCKETS, LONGEST = 2**18, 3
#: Passes over the sample, and the weight of an error.
PASSES, COST = 20, 1.0
#: Distinct words a worker remembers the shapes of.
REMEMBERED_WORDS = 200_000

_KINDS = bytes.maketrans(
    bytes(range(256)),
    bytes(ord("a") if chr(b).islower() or b > 127 else ord("A") if chr(b).isupper() else ord("0") if chr(b).isdigit() else b for b in range(256)),
)


class Shapes(dict):
    """Numbers for the shapes of words, found once for each word."""

    def __missing__(self, word: bytes) -> int:
        kinds = word.translate(_KINDS)
        shape = bytes(b for i, b in enumerate(kinds) if not i or b != kinds[i - 1])
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = number = zlib.crc32(shape) & 0x7FFFFFFF
        return number


_SHAPES = Shapes()


def features(text: str | None) -> np.ndarray:
    """The buckets of a text's n-grams; a word that repeats the one before differs from the same shape elsewhere."""
    words = (text or "").encode().split()
    shapes = np.fromiter(map(_SHAPES.__getitem__, words), np.uint64, len(words))
    repeats = np.fromiter(map(bytes.__eq__, words[1:], words), bool, max(0, len(words) - 1))
    shapes[1:] += repeats * np.uint64(0x9E3779B9)
    grams, mixed = [np.zeros(1, np.uint64)], np.zeros(len(words), np.uint64)
    for n in range(min(LONGEST, len(words))):
        mixed = (mixed[: len(words) - n] * np.uint64(0x100000001B3)) ^ (shapes[n:] + np.uint64(n + 1))
        mixed = mixed * np.uint64(0xFF51AFD7ED558CCD)
        grams.append((mixed >> np.uint64(40)) % np.uint64(BUCKETS))
    return np.unique(np.concatenate(grams)).astype(np.int32)


@dataclass
class QualityModel:
    """Weights of the features, and how a margin becomes a probability."""

    weights: np.ndarray
    slope: float
    shift: float

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        margins = np.array([self.margin(features(t)) for t in texts])
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))

    def margin(self, found: np.ndarray) -> float:
        return self.weights[found].sum() / np.sqrt(len(found))


def log_count_ratios(found: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """For each feature, the log of its share in good texts over that in bad ones."""
    shares = []
    for label in (True, False):
        own = [f for f, g in zip(found, good) if g == label]
        counts = np.bincount(np.concatenate(own), minlength=BUCKETS) + 1.0
        shares.append(counts / (len(own) + 2))
    ratios = np.log(shares[0] / shares[1])
    ratios[0] = 1.0  # every text has this one, so short texts lean to what most texts are
    return ratios


def hinge_weights(found: list[np.ndarray], good: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Weights of the scaled features by dual coordinate descent; errors in the rarer class weigh more."""
    rows = [ratios[f] / np.sqrt(len(f)) for f in found]
    signs = np.where(good, 1.0, -1.0)
    most = COST * len(good) / (2 * np.where(good, good.sum(), (~good).sum()))
    squares = np.array([r @ r for r in rows]) + 1e-12
    weights, duals = np.zeros(BUCKETS), np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            slack = signs[i] * (weights[found[i]] @ rows[i]) - 1
            dual = min(max(duals[i] - slack / squares[i], 0.0), most[i])
            if dual != duals[i]:
                weights[found[i]] += (dual - duals[i]) * signs[i] * rows[i]
                duals[i] = dual
    return weights * ratios


def probability(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the labels best, by Newton's method."""
    # Labels a little inside 0 and 1 keep the curve finite where margins part the classes.
    aims = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    inputs, curve = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        slopes = inputs.T @ (inputs * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2)
        curve = curve + np.linalg.solve(slopes, inputs.T @ (aims - p) - 1e-6 * curve)
    return float(curve[0]), float(curve[1])


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learns from ``text`` of ``docs`` and ``quality`` (1 good, 0 bad) of ``labels``, both with doc_id."""
    chosen = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality").dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"quality": batch["quality"], "found": [features(t) for t in batch["text"]]})

    # The sample's ids are few by definition; so the texts stay where they are.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = texts.mapInPandas(reduce, "quality int, found array<int>").toPandas()
    found, good = [np.asarray(f) for f in sample["found"]], sample["quality"].to_numpy() == 1
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(BUCKETS), 0.0, float(np.log(share / (1 - share))))
    weights = hinge_weights(found, good, log_count_ratios(found, good))
    # Margins of texts the model has not seen come from models fitted without them.
    unseen, fold = np.zeros(len(good)), np.arange(len(good)) % 3
    for k in range(3):
        rest = [i for i in range(len(good)) if fold[i] != k]
        if good[rest].all() or not good[rest].any():
            return QualityModel(weights, 1.0, 0.0)
        own = [found[i] for i in rest]
        part = QualityModel(hinge_weights(own, good[rest], log_count_ratios(own, good[rest])), 1.0, 0.0)
        unseen[fold == k] = [part.margin(found[i]) for i in np.flatnonzero(fold == k)]
    return QualityModel(weights, *probability(unseen, good))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Adds ``score``, the chance that the text is good, to ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(score=shared.value.scores(batch["text"]))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInPandas(run, f"{fields}, score double")
