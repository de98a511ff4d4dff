"""Text quality as a regularised quadratic discriminant over document statistics.

Each text is reduced to a few statistics (length, shares of capitals, symbols and digits, repeated
words and lines), on scales where ordinary texts look roughly normal. Both classes get a mean and a
covariance, shrunk towards the diagonal of the covariance of all labelled rows. A text's score comes from the
difference of its two log-densities: Mahalanobis distances through the Cholesky factors, which are
computed once and go to the tasks with the model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.text import column, free_name, map_texts

SHRINKAGE = 0.2
KEEP_FROM = 0.7


def document_statistics(texts: Sequence[bytes | None]) -> np.ndarray:
    """One row of statistics per text; a NULL text counts as an empty one."""
    counts = np.array([_counts(text or b"") for text in texts], dtype=float).reshape(-1, 12)
    size, words, upper, lower, digits, high, symbols, stops, repeated, in_a_row, lines, repeated_lines = counts.T

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.log((part + 0.1) / (whole + 2.0))

    return np.column_stack([
        np.log1p(words),
        share(upper, upper + lower),
        share(symbols, size),
        share(stops, words),
        share(digits, size),
        share(high, size),
        share(repeated, words),
        share(in_a_row, words),
        share(size - words, words),
        share(repeated_lines, lines),
    ])


def _counts(text: bytes) -> tuple:
    per_byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    upper, lower, digits = per_byte[65:91].sum(), per_byte[97:123].sum(), per_byte[48:58].sum()
    high, space = per_byte[128:].sum(), per_byte[32] + per_byte[9:14].sum()
    stops = per_byte[44] + per_byte[46]
    words, lines = text.split(), text.split(b"\n")
    return (
        len(text), len(words), upper, lower, digits, high,
        len(text) - upper - lower - digits - high - space - stops, stops,
        len(words) - len(set(words)), sum(map(eq, words, words[1:])), len(lines), len(lines) - len(set(lines)),
    )


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Means, Cholesky factors of the covariances and log priors of the classes 0 and 1."""

    means: np.ndarray
    factors: np.ndarray
    log_priors: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        density = []
        for mean, factor, prior in zip(self.means, self.factors, self.log_priors):
            scaled = np.linalg.solve(factor, (statistics - mean).T)
            density.append(prior - 0.5 * (scaled**2).sum(axis=0) - np.log(np.diag(factor)).sum())
        return 1.0 / (1.0 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit_discriminant(
    docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
    shrinkage: float = SHRINKAGE,
) -> QuadraticDiscriminant:
    """Fit on all of ``docs`` that ``labels`` marks 0 or 1.

    Only sums, sums of products and counts per class reach the driver. Labels that are NULL or
    neither 0 nor 1 are left out. A class without rows takes the mean and covariance of all rows
    and so never decides; with no labelled row at all, every score is 0.5.
    """
    marks = labels.where(column(label).isin(0, 1)).select(column(key).alias("key"), column(label).alias("label"))
    keyed = docs.select(column(key).alias("key"), column(text).alias("text"))
    size = document_statistics([b""]).shape[1]
    measured = map_texts(
        keyed, lambda texts: [document_statistics(texts).tolist()],
        [T.StructField("x", T.ArrayType(T.DoubleType()))], carry=["key"],
    )
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    x = [F.col("x")[i] for i in range(size)]
    sums = (
        measured.join(marks, "key")
        .groupBy("label")
        .agg(F.count("*"), F.array(*[F.sum(v) for v in x]), F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]))
        .collect()
    )
    count, total, products = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for mark, n, s, p in sums:
        count[mark], total[mark] = n, s
        for (i, j), v in zip(pairs, p):
            products[mark, i, j] = products[mark, j, i] = v
    return _discriminant(count, total, products, shrinkage)


def _discriminant(count: np.ndarray, total: np.ndarray, products: np.ndarray, shrinkage: float) -> QuadraticDiscriminant:
    def moments(n: float, s: np.ndarray, p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = s / max(n, 1)
        return mean, p / max(n, 1) - np.outer(mean, mean)

    size = total.shape[1]
    overall_mean, overall = moments(count.sum(), total.sum(axis=0), products.sum(axis=0))
    target = np.diag(np.maximum(np.diag(overall), 0) + 1e-3)
    means, factors = np.empty((2, size)), np.empty((2, size, size))
    for mark in (0, 1):
        mean, covariance = moments(count[mark], total[mark], products[mark]) if count[mark] else (overall_mean, overall)
        means[mark] = mean
        factors[mark] = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * target)
    return QuadraticDiscriminant(means, factors, np.log((count + 1) / (count.sum() + 2)))


def score_quality(
    docs: DataFrame, model: QuadraticDiscriminant, text: str = "text", carry: Sequence[str] | None = None,
    into: str = "score",
) -> DataFrame:
    """``docs`` (or its ``carry`` columns) with the probability of good quality in column ``into``.

    NULL and empty texts are scored like any other, from zero counts. A column of ``docs`` that is
    already called ``into`` is replaced.
    """
    return map_texts(
        docs, lambda texts: [model.score(document_statistics(texts)).tolist()],
        [T.StructField(into, T.DoubleType())], text=text, carry=docs.columns if carry is None else carry,
    )


def keep_good_quality(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` that score at least ``keep_from``, with the columns they came with."""
    name = free_name(docs, "score")
    scored = score_quality(docs, fit_discriminant(docs, labels), into=name)
    return scored.where(F.col(name) >= keep_from).drop(name)


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of the documents is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_discriminant(docs, labels.where(~held_out))
    scored = score_quality(docs, model, carry=["doc_id"])
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")
    )
