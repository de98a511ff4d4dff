"""Aligning the tokens of two tokenizers, and counting which tokens stand for each other across a corpus.

Both sides cut the same bytes. Two as-of merges, keyed by document, find the other side's token that covers each token's first
byte; together they give all overlaps. Where tokens of both sides start at the same byte, the tokens before end together, so
these bytes part the document into groups. Every token of a group is linked with every token of the group's other side.

Per document, equal links are one entry with a count. So a pair's number of documents is an ordinary aggregation. Pairs in
so many documents that few others can match them are looked up in a broadcast table of bounded size; the rest are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.text import column
from fleetlens.llm.tokens import ByteLevelTokenizer, PieceTokenizer
from fleetlens.session import work_dir

# Texts aligned at a time hold about as many characters; a longer text is taken alone.
CHARS_AT_ONCE = 1_000_000
# Groups with more links than this are counted by distinct tokens instead of being written out.
LINKS_WRITTEN_OUT = 4096
# No more pairs than this are broadcast.
MOST_BROADCAST = 500_000

_LINK = T.StructType([T.StructField(n, T.IntegerType()) for n in ("left", "right")] + [T.StructField("times", T.LongType())])
_COUNTS = ("n_left", "n_right", "n_groups", "n_overlaps", "n_links")


def align_tokens(
    docs: DataFrame, left: ByteLevelTokenizer, right: PieceTokenizer, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """How both tokenizers cut each text, preceded by a space. One row per row of ``docs``:

    * ``key``
    * ``n_left``, ``n_right``, ``n_groups``, ``n_overlaps``, ``n_links``
    * ``groups``: ids of each group, as in ``12,7|40;3|9,9``: the left side's, a bar, the right side's, a semicolon between groups
    * ``links``: distinct pairs of linked ids with how ``times`` they are linked

    NULL and empty texts, and those that a tokenizer doesn't give back byte by byte, have no tokens: their counts are 0, ``groups``
    and ``links`` are empty. ``left`` gets the space with the text; ``right`` puts it there itself. A task holds one text or
    about a million characters at a time, which take some 200 bytes of memory each.
    """
    source = docs.select(column(key).alias("key"), column(text).cast("string").alias("text"))
    schema = T.StructType([
        source.schema["key"], *[T.StructField(n, T.LongType()) for n in _COUNTS],
        T.StructField("groups", T.StringType()), T.StructField("links", T.ArrayType(_LINK)),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(left, right)
        for batch in batches:
            first, held, texts = 0, 0, []
            for value in batch.column(1).cast(pa.large_binary()):
                texts.append((value.as_py() or b"").decode(errors="replace"))
                held += len(texts[-1])
                if held >= CHARS_AT_ONCE or first + len(texts) == batch.num_rows:
                    keys = batch.column(0).slice(first, len(texts))
                    yield pa.RecordBatch.from_arrays([keys, *aligner.align(texts)], names=schema.names)
                    first, held, texts = first + len(texts), 0, []

    return source.mapInArrow(run, schema)


def covering(tokens: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    """For each of ``tokens``, the number of the token in ``others`` that covers its first byte.

    Both have ``doc`` and ``at``, the first byte, and are in order of ``at``.
    """
    return pd.merge_asof(tokens, others.assign(number=np.arange(len(others))), on="at", by="doc")["number"].to_numpy()


class _Aligner:
    def __init__(self, left: ByteLevelTokenizer, right: PieceTokenizer):
        self.sides = [(t, t.token_bytes, np.array([len(b) for b in t.token_bytes])) for t in (left, right)]
        self.spaced = (" ", "")
        self.n_right = len(right.token_bytes)
        most = max(len(t.token_bytes) for t in (left, right))
        self.labels = pa.array([f"{i}{end}" for i in range(most) for end in (",", "|", ";", "")])

    def align(self, texts: list[str]) -> list[pa.Array]:
        """Columns after the key for ``texts``."""
        ids: list[list[np.ndarray]] = [[], []]
        docs = []
        for number, text in enumerate(texts):
            if not text:
                continue
            whole = f" {text}".encode()
            cut = [t.encode(space + text) for (t, _, _), space in zip(self.sides, self.spaced)]
            if all(b"".join([names[i] for i in c.tolist()]) == whole for c, (_, names, _) in zip(cut, self.sides)):
                docs.append(number)
                for side, c in zip(ids, cut):
                    side.append(c)
        if not docs:
            none = pa.array([0] * len(texts), pa.int64())
            return [none] * len(_COUNTS) + [pa.array([""] * len(texts)), pa.array([[]] * len(texts), _arrow_links())]
        return self._columns(ids, np.array(docs), len(texts))

    def _columns(self, ids: list[list[np.ndarray]], docs: np.ndarray, n_texts: int) -> list[pa.Array]:
        tokens, flat = [], []
        for side, (_, _, sizes) in zip(ids, self.sides):
            flat.append(np.concatenate(side).astype(np.int64))
            ends = np.cumsum(sizes[flat[-1]])
            doc = np.repeat(docs, [len(s) for s in side])
            tokens.append(pd.DataFrame({"doc": doc, "at": ends - sizes[flat[-1]]}))
        left, right = tokens
        over_left, over_right = covering(left, right), covering(right, left)
        starts = [
            right["at"].to_numpy()[over_left] == left["at"].to_numpy(),
            left["at"].to_numpy()[over_right] == right["at"].to_numpy(),
        ]
        group = [np.cumsum(s) - 1 for s in starts]
        n_groups = group[0][-1] + 1
        size = [np.bincount(g, minlength=n_groups) for g in group]
        first = [np.cumsum(s) - s for s in size]
        group_doc = left["doc"].to_numpy()[starts[0]]
        links = size[0] * size[1]
        counts = [np.bincount(docs_of, minlength=n_texts) for docs_of in (left["doc"], right["doc"], group_doc)]
        # Each token overlaps the one that covers its start; tokens that start together give the same overlap twice.
        n_overlaps = counts[0] + counts[1] - counts[2]
        n_links = np.zeros(n_texts, np.int64)
        np.add.at(n_links, group_doc, links)
        made = [pa.array(c.astype(np.int64)) for c in (*counts, n_overlaps, n_links)]
        return [*made, self._texts(flat, group, size, first, group_doc, counts), self._links(flat, size, first, group_doc, links, n_texts)]

    def _texts(self, flat, group, size, first, group_doc, counts) -> pa.Array:
        """``groups`` of every text: all tokens in order, each with the sign that follows it, joined up."""
        label = np.empty(len(flat[0]) + len(flat[1]), np.int64)
        place = [
            np.arange(len(flat[0])) + first[1][group[0]],
            np.arange(len(flat[1])) + (first[0] + size[0])[group[1]],
        ]
        for ids, at in zip(flat, place):
            label[at] = 4 * ids
        label[place[0][first[0] + size[0] - 1]] += 1
        ends = place[1][first[1] + size[1] - 1]
        label[ends] += 2
        label[ends[np.append(group_doc[1:] != group_doc[:-1], True)]] += 1
        written = self.labels.take(pa.array(label)).cast(pa.large_string())
        borders = np.frombuffer(written.buffers()[1], np.int64, len(label) + 1, written.offset * 8)
        offsets = borders[np.append(0, np.cumsum(counts[0] + counts[1]))]
        texts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.copy()), written.buffers()[2])
        return texts.cast(pa.string())

    def _links(self, flat, size, first, group_doc, links, n_texts) -> pa.Array:
        """Distinct ``links`` of every text."""
        small = np.flatnonzero(links <= LINKS_WRITTEN_OUT)
        of = np.repeat(small, links[small])
        nth = np.arange(len(of)) - np.repeat(np.cumsum(links[small]) - links[small], links[small])
        row, col = np.divmod(nth, size[1][of])
        span = len(self.sides[0][1]) * self.n_right
        pair = group_doc[of] * span + flat[0][first[0][of] + row] * self.n_right + flat[1][first[1][of] + col]
        pair, times = np.unique(pair, return_counts=True)
        pairs, counts = [pair], [times]
        for g in np.flatnonzero(links > LINKS_WRITTEN_OUT):
            (a, n_a), (b, n_b) = (np.unique(i[f[g] : f[g] + s[g]], return_counts=True) for i, f, s in zip(flat, first, size))
            pairs.append((group_doc[g] * span + a[:, None] * self.n_right + b).ravel())
            counts.append((n_a[:, None] * n_b).ravel())
        if len(pairs) > 1:
            pair, back = np.unique(np.concatenate(pairs), return_inverse=True)
            times = np.zeros(len(pair), np.int64)
            np.add.at(times, back, np.concatenate(counts))
        doc, pair = np.divmod(pair, span)
        left, right = np.divmod(pair, self.n_right)
        fields = [pa.array(left.astype(np.int32)), pa.array(right.astype(np.int32)), pa.array(times.astype(np.int64))]
        rows = pa.StructArray.from_arrays(fields, ["left", "right", "times"])
        offsets = np.searchsorted(doc, np.arange(n_texts + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), rows).cast(_arrow_links())


def _arrow_links() -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(T.ArrayType(_LINK))


def link_frequencies(aligned: DataFrame) -> DataFrame:
    """``left``, ``right``, ``docs`` (documents that hold the pair linked) and ``best``: no other pair of this left id is in more."""
    pairs = aligned.select(F.inline("links")).groupBy("left", "right").agg(F.count(F.lit(1)).alias("docs"))
    # One row per id of the left vocabulary at most.
    most = pairs.groupBy("left").agg(F.max("docs").alias("most"))
    return pairs.join(F.broadcast(most), "left").select("left", "right", "docs", (F.col("docs") == F.col("most")).alias("best"))


def with_link_scores(aligned: DataFrame, most_broadcast: int = MOST_BROADCAST) -> DataFrame:
    """``aligned`` without ``links``, but with ``n_best`` (links whose pair is the best of its left id) and ``count_sum`` (documents of
    the pair, summed over all links).

    ``aligned`` is written to the shared folder first, so texts are tokenized once. A pair that is in more than one
    ``most_broadcast``-th of all (document, pair) entries is broadcast; there can't be more than ``most_broadcast`` of these.
    """
    spark, folder = aligned.sparkSession, work_dir(aligned.sparkSession, "token-alignment")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/documents")
    stored = spark.read.parquet(f"{folder}/documents")
    link_frequencies(stored).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    entries = pairs.agg(F.sum("docs")).first()[0] or 0
    often = F.col("docs") > entries / most_broadcast
    links = stored.select("_row", F.inline("links"))
    hot = F.broadcast(pairs.where(often))
    known = links.join(hot, ["left", "right"])
    rest = links.join(hot.select("left", "right"), ["left", "right"], "left_anti").join(pairs.where(~often), ["left", "right"])

    def per_row(found: DataFrame) -> DataFrame:
        return found.groupBy("_row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum")
        )

    sums = per_row(known).union(per_row(rest)).groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    scored = stored.drop("links").join(sums, "_row", "left").drop("_row")
    return scored.fillna(0, ["n_best", "count_sum"])


def token_alignment_job(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' cuts of every document line up, and how usual their links are in the corpus."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    aligned = align_tokens(docs, ByteLevelTokenizer.from_file(), PieceTokenizer.from_file())
    digest = F.when(F.col("n_left") > 0, F.sha2("groups", 256)).otherwise("")
    scored = with_link_scores(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select(
        F.col("key").alias("doc_id"), F.col("n_left").alias("n_a"), F.col("n_right").alias("n_b"), "n_groups", "n_links", "n_best", "count_sum",
        "groups_sha256",
    )
