"""Language identification by the nearest of several TF-IDF centroids per language.

A text becomes a vector of hashed byte trigrams of its letters, in lower case, weighted by TF-IDF and
scaled to length one. Each language has a few centroids from clustering sampled texts, since its texts
aren't all of one kind. The centroid with the largest cosine names the language. A text further from
it than nearly all texts it was learned from is rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.text import column, map_texts

BUCKETS = 4096
CENTROIDS = 4
# Texts per language to learn from: the bound on what one clustering task holds.
TEXTS_PER_LANGUAGE = 2000
REJECTED_SHARE = 0.01
UNDETERMINED = "und"

# Digits and ASCII signs say nothing about the language.
_SIGNS = bytes(b for b in range(33, 128) if not chr(b).isalpha())


def trigram_counts(texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigram counts per text, and which texts have a letter at all."""
    counts, letters = np.zeros((len(texts), BUCKETS), np.float32), np.zeros(len(texts), bool)
    for row, text in enumerate(texts):
        plain = (text or b"").decode("utf-8", "replace").lower()
        letters[row] = any(map(str.isalpha, plain))
        if letters[row]:
            codes = np.frombuffer(b" " + plain.encode("utf-8").translate(None, _SIGNS) + b" ", np.uint8).astype(np.uint32)
            hashed = (codes[:-2] * 0x9E3779B1 + codes[1:-1] * 0x85EBCA77 + codes[2:] * 0xC2B2AE3D) >> 20
            counts[row] = np.bincount(hashed, minlength=BUCKETS)
    return counts, letters


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights, and each centroid's language, direction and least accepted cosine."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray

    def identify(self, texts: Sequence[bytes | None]) -> tuple[list[str], list[float], list[bool]]:
        """Language, cosine and rejection for each text; without a letter or a model: ``und``, 0 and rejected."""
        counts, known = trigram_counts(texts)
        if not self.languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts), [True] * len(texts)
        cosine = unit_rows(counts, self.idf) @ self.centroids.T
        best = cosine.argmax(axis=1)
        score = np.clip(cosine[np.arange(len(texts)), best], 0.0, 1.0)
        languages = [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
        return languages, np.where(known, score, 0.0).tolist(), ((score < self.least[best]) | ~known).tolist()


def unit_rows(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.sqrt(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def cluster_directions(vectors: np.ndarray, clusters: int, rounds: int = 15) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: unit centroids, and the cluster of each row. Starts from rows far from each other."""
    chosen = vectors[:1]
    while len(chosen) < min(clusters, len(vectors)):
        chosen = np.vstack([chosen, vectors[(vectors @ chosen.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        member = (vectors @ chosen.T).argmax(axis=1)
        sums = np.vstack([vectors[member == c].sum(axis=0) if (member == c).any() else chosen[c] for c in range(len(chosen))])
        chosen = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return chosen, (vectors @ chosen.T).argmax(axis=1)


def fit_language_model(
    docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
    texts_per_language: int = TEXTS_PER_LANGUAGE, centroids: int = CENTROIDS,
) -> LanguageModel:
    """Learn from the rows of ``docs`` that have a text and a language.

    From each language, about ``texts_per_language`` rows are taken by a hash of key and text (all, if there are
    fewer); IDF weights and centroids come from these. Rows without a letter teach nothing.
    """
    known = docs.select(column(text).alias("text"), column(language).alias("language"), F.xxhash64(column(key), column(text)).alias("h"))
    known = known.where("text is not null and language is not null")
    # One short row per language: far less than the model's own centroids. Broadcast, so that only drawn texts are shuffled.
    sizes = F.broadcast(known.groupBy("language").agg(F.count("*").alias("size")))
    draw = F.pmod("h", F.lit(1_000_000)) < F.lit(1_000_000) * texts_per_language / F.col("size")
    sample = known.join(sizes, "language").where(draw).select("language", "text")

    def document_frequency(texts: list[bytes | None]) -> list[list]:
        counts, letters = trigram_counts(texts)
        used = [np.flatnonzero(row).tolist() for row in counts]
        return [[u + [BUCKETS] if k else [] for u, k in zip(used, letters)]]

    seen = map_texts(sample, document_frequency, [T.StructField("bucket", T.ArrayType(T.IntegerType()))])
    frequency = np.zeros(BUCKETS + 1)
    for bucket, n in seen.select(F.explode("bucket").alias("bucket")).groupBy("bucket").count().collect():
        frequency[bucket] = n
    idf = np.log((frequency[BUCKETS] + 1) / (frequency[:BUCKETS] + 1)).astype(np.float32) + 0.1

    def cluster(group: pd.DataFrame) -> pd.DataFrame:
        texts = [t.encode("utf-8") for t in group["text"].sort_values()]
        counts, letters = trigram_counts(texts)
        vectors = unit_rows(counts[letters], idf)
        if not len(vectors):
            return pd.DataFrame({"language": [], "centroid": [], "least": []})
        directions, member = cluster_directions(vectors, centroids)
        near = [(vectors[member == c] @ d) for c, d in enumerate(directions)]
        least = [float(np.quantile(n, REJECTED_SHARE)) if len(n) else 0.0 for n in near]
        name = group["language"].iloc[0]
        return pd.DataFrame({"language": name, "centroid": [d.astype(float).tolist() for d in directions], "least": least})

    learned = sample.groupBy("language").applyInPandas(cluster, "language string, centroid array<double>, least double")
    rows = sorted(learned.collect(), key=lambda r: (r.language, r.centroid))
    directions = np.array([r.centroid for r in rows], np.float32).reshape(-1, BUCKETS)
    return LanguageModel(idf, [r.language for r in rows], directions, np.array([r.least for r in rows]))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text", carry: Sequence[str] | None = None
) -> DataFrame:
    """``docs`` (or its ``carry`` columns) with ``lang_pred``, its cosine ``score`` and whether it is ``rejected``.

    ``lang_pred`` is the nearest language even where it is rejected, and ``und`` for texts that are NULL or
    have no letter. Columns of ``docs`` with these names are replaced.
    """
    fields = [
        T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
        T.StructField("rejected", T.BooleanType()),
    ]
    return map_texts(docs, model.identify, fields, text=text, carry=docs.columns if carry is None else carry)


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    found = identify_languages(docs, model, carry=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
