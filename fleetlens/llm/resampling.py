"""Drawing the documents that are most like a target corpus, by importance resampling over hashed word runs.

Documents and target are compared by how often runs of words fall into each of a fixed number of buckets. A document's weight is the
mean log ratio of both shares over its runs; a random number per document, added to the weight, makes the highest
scores a weighted draw without replacement.

A run's bucket is the CRC-32 of its text. The distinct words of a block of texts are put in an Aho-Corasick automaton with a space on
either side, so it finds whole words only. It emits each word's CRC and length, and the CRC of a run follows
from those of its words, without looking at the text again.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.decontamination import WORD_BYTES
from fleetlens.llm.text import TEXTS_AT_ONCE, column, map_texts
from fleetlens.session import checkpoint_root

BUCKETS = 10_000
RUN_WORDS = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024


@lru_cache(maxsize=64)
def _zeros_table(power: int) -> np.ndarray:
    """What 2**power zero bytes do to a CRC-32, per byte of it."""
    if power == 0:
        low = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            low = np.where(low & 1, (low >> 1) ^ np.uint32(0xEDB88320), low >> 1)
        values = np.arange(256, dtype=np.uint32)
        return np.stack([low, *[values << np.uint32(8 * (b - 1)) for b in (1, 2, 3)]])
    half = _zeros_table(power - 1)
    return np.stack([_through(half, row) for row in half])


def _through(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    out = table[0][crcs & 255]
    for byte in (1, 2, 3):
        out = out ^ table[byte][(crcs >> np.uint32(8 * byte)) & 255]
    return out


def joined_crcs(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each text made of two, from both texts' CRCs (uint32) and the ``lengths`` of the second ones."""
    crcs, power = first.copy(), 0
    while (lengths >> power).any():
        longer = (lengths >> power) & 1 == 1
        crcs[longer] = _through(_zeros_table(power), crcs[longer])
        power += 1
    return crcs ^ second


class WordScanner:
    """Finds the words of a block of texts; knows each distinct word's CRC, with and without a space before it, and length."""

    def __init__(self, texts: Sequence[bytes]):
        words = list(set().union(*[text.split() for text in texts]))
        self.crc = np.array([zlib.crc32(w) for w in words], np.uint32)
        self.spaced_crc = np.array([zlib.crc32(b" " + w) for w in words], np.uint32)
        self.spaced_length = np.array([len(w) + 1 for w in words], np.int64)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, word in enumerate(words):
            self.automaton.add_word(f" {word.decode('latin-1')} ", number)
        self.automaton.make_automaton()

    def words(self, text: bytes) -> np.ndarray:
        """Numbers of the words of ``text``, in order."""
        if not len(self.crc):
            return np.empty(0, np.int64)
        return np.fromiter(map(itemgetter(1), self.automaton.iter(f" {text.decode('latin-1')} ")), np.int64)

    def runs(self, words: np.ndarray, run_words: int) -> np.ndarray:
        """CRC-32 of all runs of 1 to ``run_words`` of these words, joined by one space."""
        crcs = self.crc[words]
        found = [crcs]
        for more in range(1, min(run_words, len(words))):
            last = words[more:]
            crcs = joined_crcs(crcs[:-1], self.spaced_crc[last], self.spaced_length[last])
            found.append(crcs)
        return np.concatenate(found)


def scanned(texts: Sequence[bytes | None], buckets: int, run_words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and the buckets of all runs, for each text."""
    plain = [(text or b"").translate(WORD_BYTES) for text in texts]
    scanner = WordScanner(plain)
    for text in plain:
        words = scanner.words(text)
        yield len(words), scanner.runs(words, run_words) % buckets


def bucket_counts(texts: DataFrame, text: str, buckets: int, run_words: int) -> np.ndarray:
    """How many runs of all ``texts`` fall into each bucket. Every task sends one row per bucket at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                for _, found in scanned(batch.column(0).slice(start, TEXTS_AT_ONCE).to_pylist(), buckets, run_words):
                    counts += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "runs"])

    source = texts.select(column(text).cast("string").cast("binary").alias("text"))
    rows = source.mapInArrow(run, "bucket long, runs long").groupBy("bucket").agg(F.sum("runs").alias("runs")).collect()
    counts = np.zeros(buckets, np.int64)
    for bucket, runs in rows:
        counts[bucket] = runs
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's shares in target and corpus, each count taken as one higher; rounded down."""
    s_all, t_all, buckets = float(corpus.sum()), float(target.sum()), len(corpus)
    ratios = [(t + 1.0) * (s_all + buckets) / ((s + 1.0) * (t_all + buckets)) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def resampling_scores(
    docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text",
    buckets: int = BUCKETS, run_words: int = RUN_WORDS, least_words: int = LEAST_WORDS, percent: int = PERCENT, seed: int = SEED,
) -> DataFrame:
    """Each document's likeness to ``target`` and its place in the draw; one row per row of ``docs``.

    ``key``, ``n_words``, ``n_features`` (runs of 1 to ``run_words`` words), ``weight`` (mean gain of its runs, rounded down; 0 without runs),
    ``score`` (weight plus a random number that depends on ``seed`` and key), and ``rank``: from 1 for the highest score (of equal
    ones, the smallest key) among the drawn ``percent`` of documents with ``least_words`` words or more; NULL for the others.

    A NULL text has no words; a NULL key gets the random number of an empty one. Rows with equal keys and texts have
    equal scores, and ranks of their own.
    """
    checkpoint_root(docs.sparkSession)
    gain = gains(bucket_counts(docs, text, buckets, run_words), bucket_counts(target, target_text, buckets, run_words))

    def weigh(texts: list[bytes | None]) -> tuple[list[int], list[int], list[int]]:
        n_words, n_features, weights = [], [], []
        for count, found in scanned(texts, buckets, run_words):
            n_words.append(count)
            n_features.append(len(found))
            weights.append(int(gain[found].sum()) // len(found) if len(found) else 0)
        return n_words, n_features, weights

    fields = [T.StructField(n, T.LongType()) for n in ("n_words", "n_features", "weight")]
    source = docs.select(column(key).alias("key"), column(text).alias("text"))
    weighed = map_texts(source, weigh, fields, carry=["key"])
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit("")))
    drawn = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(drawn)))
    return _ranked(weighed.withColumn("score", score).checkpoint(), least_words, percent)


def _ranked(scored: DataFrame, least_words: int, percent: int) -> DataFrame:
    """Adds ``rank``: documents with higher scores are counted per score, so that only those of one score are put in order together."""
    takes_part = F.col("n_words") >= least_words
    per_score = scored.where(takes_part).groupBy("score").agg(F.count(F.lit(1)).alias("docs"))
    # Scores are thousandths of log ratios: some ten thousand values, however many documents there are.
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = per_score.select(
        "score", F.coalesce(F.sum("docs").over(higher), F.lit(0)).alias("before"),
        F.floor(F.sum("docs").over(Window.partitionBy()) * percent / 100).alias("most"),
    ).where("before < most")
    among_equals = Window.partitionBy("score", "before").orderBy(F.col("key").asc_nulls_last())
    candidates = scored.where(takes_part).join(F.broadcast(places), "score")
    numbered = candidates.withColumn("rank", F.col("before") + F.row_number().over(among_equals))
    columns = [c for c in scored.columns]
    ranked = numbered.select(*columns, F.when(F.col("rank") <= F.col("most"), F.col("rank")).alias("rank"))
    others = scored.where(~takes_part).unionByName(scored.where(takes_part).join(F.broadcast(places), "score", "left_anti").select(*columns))
    return ranked.unionByName(others.withColumn("rank", F.lit(None).cast("long")))


def draw_documents(docs: DataFrame, target: DataFrame, key: str = "doc_id", **how) -> DataFrame:
    """The rows of ``docs`` whose keys are drawn, with all their columns. Further arguments go to ``resampling_scores``."""
    drawn = resampling_scores(docs, target, key=key, **how).where("rank is not null").select(F.col("key").alias("_drawn"))
    return docs.join(drawn, column(key).eqNullSafe(F.col("_drawn")), "left_semi")


def importance_resampling_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank if it is among the tenth drawn for it."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    scores = resampling_scores(docs, benchmark)
    return scores.select(F.col("key").alias("doc_id"), "n_features", "weight", "score", "rank")
