"""A quality classifier for web text, learned from trusted positives and unlabelled text.

Positive-unlabelled learning: good texts are known, bad ones are not. The share of good
texts among all (the class prior) is estimated, the risk on bad texts is
derived from the unlabelled ones, and its estimate is kept from turning
negative, which is what a flexible model would otherwise exploit. The model sees
measures of form only, taken from whole texts in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.staging import only, staged
from patronage.llm.words import find_words, shingle_hashes, text_blocks

FEATURES = 19
_CLASSES = [np.isin(np.arange(256), list(chars)) for chars in (
    b"#*$%&|<>", b"!?", b".,;:", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"\n", b"()[]{}=_/\\@~^",
    bytes(range(128, 256)))]


def text_features(column: pa.Array) -> np.ndarray:
    """Measures of the form of every text of a column, one row each; empty texts have zeros."""
    out = np.zeros((len(column), FEATURES), dtype=np.float32)
    for first, last, data, offsets in text_blocks(column):
        part, size = out[first:last], np.maximum(np.diff(offsets), 1)
        words = find_words(data, offsets)
        n = np.diff(words.bounds)
        some, most = np.maximum(n, 1), np.log1p(n)
        for k, chars in enumerate(_CLASSES):
            total = np.concatenate([[0], np.cumsum(chars[data])])
            part[:, k] = (total[offsets[1:]] - total[offsets[:-1]]) / np.where(k == 5, some, size)
        lengths = words.ends - words.starts
        total = np.concatenate([[0], np.cumsum(lengths)])
        squares = np.concatenate([[0], np.cumsum(lengths ** 2)])
        mean = (total[words.bounds[1:]] - total[words.bounds[:-1]]) / some
        part[:, 8], part[:, 9] = mean / 10, np.sqrt(np.maximum(
            (squares[words.bounds[1:]] - squares[words.bounds[:-1]]) / some - mean ** 2, 0)) / 10
        odd = np.concatenate([[0], np.cumsum(_CLASSES[0][data[words.ends - 1]])]) if len(lengths) else np.zeros(1)
        loud = np.concatenate([[0], np.cumsum(_CLASSES[1][data[words.ends - 1]])]) if len(lengths) else np.zeros(1)
        part[:, 10] = (odd[words.bounds[1:]] - odd[words.bounds[:-1]]) / some
        part[:, 11] = (loud[words.bounds[1:]] - loud[words.bounds[:-1]]) / some
        triples, bounds = shingle_hashes(words, 3)
        for i in np.flatnonzero(n):
            distinct = len(np.unique(triples[bounds[i]:bounds[i + 1]]))
            part[i, 12] = 1 - distinct / (bounds[i + 1] - bounds[i])
        part[:, 13] = most / 10
        twice = np.concatenate([[False], words.hashes[1:] == words.hashes[:-1], [False]])
        twice = np.concatenate([[0], np.cumsum(twice[:len(words.hashes)])])
        part[:, 18] = (twice[words.bounds[1:]] - twice[words.bounds[:-1]]) / some
        part[:, 14], part[:, 15] = n < 20, n < 50
        part[:, 16] = part[:, 10] > 0.2
        part[:, 17] = part[:, 12] > 0.3
    return out


class Network:
    """A small network with one hidden layer; its score is the chance of a good text."""

    def __init__(self, weights: list[np.ndarray], mean: np.ndarray, scale: np.ndarray):
        self.weights, self.mean, self.scale = weights, mean, scale

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.weights[0] + self.weights[1])

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.hidden(x) @ self.weights[2] + self.weights[3], -30, 30)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 16,
                            steps: int = 1500, rate: float = 0.01, seed: int = 3) -> Network:
    """Minimise the non-negative unbiased risk of a network by gradient steps.

    The risk is ``prior * loss(positive, good)`` plus the larger of zero and ``loss(unlabelled, bad) - prior *
    loss(positive, bad)``. Where the second part is negative, the step goes up its slope instead. ``loss`` is logistic.
    """
    random = np.random.default_rng(seed)
    both = np.concatenate([positive, unlabelled]).astype(np.float64)
    mean, scale = both.mean(0), both.std(0) + 1e-3
    d = both.shape[1]
    net = Network([random.normal(0, d ** -0.5, (d, hidden)), np.zeros(hidden),
                   random.normal(0, hidden ** -0.5, hidden), np.zeros(1)], mean, scale)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights]
    for step in range(1, steps + 1):
        p = positive[random.integers(0, len(positive), 1024)].astype(np.float64)
        u = unlabelled[random.integers(0, len(unlabelled), 1024)].astype(np.float64)
        x = np.concatenate([p, u])
        score = net.score(x)
        bad_loss = -np.log(np.maximum(1 - score, 1e-12))
        negative_part = bad_loss[len(p):].mean() - prior * bad_loss[:len(p)].mean()
        slope = np.concatenate([-prior * score[:len(p)] / len(p), score[len(p):] / len(u)])
        if negative_part < 0:
            slope = -slope
        else:
            slope[:len(p)] += prior * (score[:len(p)] - 1) / len(p)
        h = net.hidden(x)
        back = np.outer(slope, net.weights[2]) * (1 - h ** 2)
        grads = [((x - mean) / scale).T @ back, back.sum(0), h.T @ slope, np.array([slope.sum()])]
        for w, g, (m, v) in zip(net.weights, grads, moments):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among unlabelled ones, estimated without any text known to be bad.

    A first network is fitted to half of both samples. Above any score lies at least the prior times the share of good
    texts found there, so the smallest ratio of unlabelled to good texts above a score, taken on the other
    halves, estimates the prior. Ratios of few texts are uncertain, so each is judged with its likely error added.
    """
    if len(positive) < 4 or len(unlabelled) < 4:
        return 0.5
    ranks = fit_positive_unlabelled(positive[::2], unlabelled[::2], 0.5)
    good, web = (np.sort(ranks.hidden(x[1::2]) @ ranks.weights[2]) for x in (positive, unlabelled))
    above_good = 1 - np.searchsorted(good, good) / len(good)
    ratio = (1 - np.searchsorted(web, good) / len(web)) / above_good
    error = (len(good) ** -0.5 + len(web) ** -0.5) / above_good
    return float(np.clip(ratio[np.argmin(ratio + error)], 0.01, 0.99))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = text_features(batch["text"])
        bounds = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * FEATURES)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.ListArray.from_arrays(bounds, pa.array(features.ravel()))], names=["doc_id", "features"])


def _score(model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch["features"].to_pylist(), np.float32).reshape(len(batch), FEATURES)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.value.score(x))], names=["doc_id", "score"])
    return score


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by a checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, sample_rows: int = 20_000) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) for quality: doc_id, held_out, score, predicted.

    ``labels`` has (doc_id, quality). The trusted positives are at most ``sample_rows`` documents labelled 1, the
    unlabelled text as many of all documents, both chosen by a hash and none of them held out. Other labels aren't
    used; the class prior is estimated from the two samples. Every document is scored, empty and NULL texts as texts
    without words. Without any document labelled 1 there is nothing to learn, and every score is 0.5. Repeated rows score alike.
    """
    spark = docs.sparkSession
    features = staged(only(docs, "doc_id", "text").mapInArrow(_measure, "doc_id long, features array<float>"), "features")
    known = labels.where(~held_out(F.col("doc_id")) & (F.col("quality") == 1)).select("doc_id").distinct()
    open_ = features.where(~held_out(F.col("doc_id")))

    def sample(df: DataFrame) -> np.ndarray:
        # Twice the share wanted passes the filter, so that tasks don't each send a full sample to be sorted.
        share = min(1.0, (2 * sample_rows + 100) / max(df.count(), 1))
        few = df.where(F.xxhash64("doc_id") <= F.lit(min(2**63 - 1, int(-2**63 + share * 2**64))))
        rows = few.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).select("features").collect()
        return np.array([r["features"] for r in rows], np.float32).reshape(-1, FEATURES)

    good = sample(open_.join(known, "doc_id", "left_semi"))
    if not len(good):
        return features.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.lit(0.5).alias("score"),
                               F.lit(0).alias("predicted"))
    web = sample(open_)
    model = fit_positive_unlabelled(good, web, class_prior(good, web))
    scored = features.mapInArrow(_score(spark.sparkContext.broadcast(model)), "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
