"""Text quality from trusted good texts and unlabelled web text.

No text has to be marked as bad. A linear scorer is fitted by minimising the
non-negative unbiased risk: unlabelled texts count as bad, and the share of
good texts among them, the class prior, is subtracted with the trusted texts'
own loss. The estimated part is kept from falling below zero, which would
reward overfitting. The prior is estimated first, as the smallest ratio of
unlabelled to trusted texts above any score of a plain trusted-or-unlabelled
scorer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlens.llm.rows import map_rows

HASHED = 1024
#: Most trusted, and most unlabelled, texts that a fit gathers.
FIT_ROWS = 6000
STEPS = 300
#: At this length a text's features count half.
SHORT_BYTES = 200
_CODES = 1 << 20


class Scorer(NamedTuple):
    """A fitted scorer: feature means, spreads and weights, and a bias."""

    means: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Chance that each row of features is good, 0 to 1."""
        return _chance(_centred(features, self.means, self.spreads) @ self.weights + self.bias)


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _centred(features: np.ndarray, means: np.ndarray, spreads: np.ndarray) -> np.ndarray:
    """Features in spreads from the mean. Those of short texts, which hold little evidence, are drawn to the mean."""
    size = np.expm1(features[..., HASHED:HASHED + 1])
    return (features - means) / spreads * (size / (size + SHORT_BYTES))


def text_features(text: str) -> np.ndarray:
    """Hashed byte-trigram shares (as square roots) and eight measures of form of a whole text."""
    data = np.frombuffer(text.encode(), np.uint8)
    counts = np.zeros(HASHED, np.int64)
    for first in range(0, max(0, len(data) - 2), _CODES):
        part = data[first:first + _CODES + 2].astype(np.uint32)
        codes = (part[:-2] * 0x10000 + part[1:-1] * 0x100 + part[2:]) * np.uint32(0x9E3779B1)
        counts += np.bincount(codes >> np.uint32(22), minlength=HASHED)
    shares = np.sqrt(counts / max(1, counts.sum()))
    kinds = np.bincount(data, minlength=256) / max(1, len(data))
    words = text.split()
    repeats = sum(map(str.__eq__, words, words[1:]))
    form = [
        np.log1p(len(data)), np.log1p(len(words)), kinds[65:91].sum(), kinds[48:58].sum(),
        kinds[33:48].sum() + kinds[58:65].sum() + kinds[91:97].sum() + kinds[123:127].sum(),
        len(data) / (1 + len(words)) / 10, len(set(words)) / max(1, len(words)), repeats / max(1, len(words)),
    ]
    return np.concatenate([shares, form]).astype(np.float32)


def _minimised(good: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int = STEPS) -> tuple[np.ndarray, float]:
    """Weights and bias of least risk; without a prior, unlabelled texts simply count as bad."""
    rows = np.concatenate([good, unlabelled])
    n, m = len(good), len(unlabelled)
    theta, first, second = np.zeros(rows.shape[1] + 1, np.float32), 0.0, 0.0
    for step in range(1, steps + 1):
        chance = _chance(rows @ theta[:-1] + theta[-1])
        as_good, as_bad = chance - 1, chance
        slope = np.empty(n + m, np.float32)
        if prior is None:
            slope[:n], slope[n:] = as_good[:n] / n, as_bad[n:] / m
        else:
            loss = -np.log(np.maximum(1 - chance, 1e-13))
            if loss[n:].mean() >= prior * loss[:n].mean():
                slope[:n] = prior * (as_good[:n] - as_bad[:n]) / n
                slope[n:] = as_bad[n:] / m
            else:
                slope[:n], slope[n:] = prior * as_bad[:n] / n, -as_bad[n:] / m
        gradient = np.append(slope @ rows, slope.sum())
        gradient[:-1] += 1e-3 * theta[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        theta = theta - 0.02 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        theta = theta.astype(np.float32)
    return theta[:-1], float(theta[-1])


def estimated_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among unlabelled ones, from scores of texts that the scorer was not fitted on.

    Above a high enough score only good texts are left, so the ratio of the
    two groups' shares there is the prior. Each ratio carries a margin for
    chance, which rules out thresholds with few texts.
    """
    thresholds = np.quantile(good, np.linspace(0, 0.95, 96))
    trusted = np.array([(good >= t).mean() for t in thresholds])
    others = np.array([(unlabelled >= t).mean() for t in thresholds])
    margin = np.sqrt(1 / len(good)) + np.sqrt(1 / len(unlabelled))
    best = np.argmin((others + 0.5 * margin) / trusted)
    return float(np.clip(others[best] / trusted[best], 0.05, 0.98))


def fit(good: np.ndarray, unlabelled: np.ndarray) -> Scorer:
    """A scorer from features of trusted and of unlabelled texts; without either, every score is one half."""
    width = (good if len(good) else unlabelled).shape[-1] if len(good) or len(unlabelled) else HASHED + 8
    if not len(good) or not len(unlabelled):
        return Scorer(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    means, spreads = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 0.01
    good, unlabelled = _centred(good, means, spreads), _centred(unlabelled, means, spreads)
    prior = 0.5
    if min(len(good), len(unlabelled)) > 1:
        weights, bias = _minimised(good[::2], unlabelled[::2], None, STEPS // 4)
        prior = estimated_prior(good[1::2] @ weights + bias, unlabelled[1::2] @ weights + bias)
    return Scorer(means, spreads, *_minimised(good, unlabelled, prior))


def in_held_out_fold(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the third whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def learn(docs: DataFrame, labels: DataFrame, most: int = FIT_ROWS) -> Scorer:
    """A scorer fitted on ``docs`` outside the held-out fold.

    Trusted texts have ``quality`` 1 in ``labels`` (``doc_id``, ``quality``);
    the unlabelled ones are a sample of all documents, their labels ignored, so
    they hold good texts in the share that the corpus has. At most ``most`` of
    each, chosen by a hash of the id, are read and gathered for the fit.
    """
    def chosen(ids: DataFrame, good: int) -> DataFrame:
        ids = ids.where("doc_id is not null").where(~in_held_out_fold()).select("doc_id").distinct()
        return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).withColumn("good", F.lit(good))

    # At most 2 * most ids.
    wanted = chosen(labels.where("quality = 1"), 1).unionByName(chosen(docs, 0))

    def describe(rows: Iterator[tuple]) -> Iterable[tuple]:
        for good, text in rows:
            yield good, text_features(text or "").astype(np.float16).tobytes()

    found = map_rows(docs.select("doc_id", "text").join(F.broadcast(wanted), "doc_id").select("good", "text"),
                     describe, {"good": "int", "features": "binary"}).toArrow()
    good = found["good"].to_numpy() == 1
    features = np.frombuffer(b"".join(found["features"].to_pylist()), np.float16).reshape(len(good), HASHED + 8)
    return fit(features[good].astype(np.float32), features[~good].astype(np.float32))


def score(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs`` (``doc_id``, ``text``).

    ``score`` is the chance, 0 to 1, that the whole text is good, and
    ``predicted`` is 1 from one half on. A NULL text counts as empty.
    """
    def scored(rows: Iterator[tuple]) -> Iterable[tuple]:
        for doc_id, text in rows:
            chance = float(scorer.scores(text_features(text or "")))
            yield doc_id, chance, int(chance >= 0.5)

    found = map_rows(docs.select("doc_id", "text"), scored, {"doc_id": "long", "score": "double", "predicted": "int"})
    return found.select("doc_id", F.coalesce(in_held_out_fold(), F.lit(False)).alias("held_out"), "score", "predicted")


def keep_good(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """``docs`` without the texts that the scorer rejects."""
    @F.pandas_udf("boolean")
    def good(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda text: bool(scorer.scores(text_features(text or "")) >= 0.5)).astype(bool)

    return docs.where(good("text"))
