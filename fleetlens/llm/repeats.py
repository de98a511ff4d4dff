"""Removing long byte strings that occur more than once in a corpus.

Every byte covered by a string of ``REPEAT`` bytes that also starts elsewhere goes. Four steps find these strings:

1. Each start position belongs to an anchor: the smallest hash of 16 bytes among the next ``SPREAD`` ones.
   Equal strings have their anchor at the same distance, and all strings of an anchor contain its core, the
   ``CORE`` bytes from the anchor on. So only anchors whose core occurs twice matter.
2. Where all anchors with a core are alike to the last byte any of their strings reaches, all of these repeat.
3. Elsewhere, the few different surroundings of a core are compared. Each becomes a short sequence: the bytes before the
   core, one symbol for the core, and the bytes behind. Of many such sequences a Burrows-Wheeler transform is made, and
   common prefixes of neighbouring suffixes are found in order of length by extending backwards, breadth first.
   That stops at the length of a full string; pairs not told apart by then begin repeated strings.
4. Surroundings of cores that have very many of them are cut into their single strings, which are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.rolling import mixed, part_hashes, running_sums, window_minima
from fleetlens.llm.text import column, expand_texts
from fleetlens.session import checkpoint_root, work_dir

REPEAT = 400
SPREAD = 128
CORE = REPEAT - SPREAD + 1
GRAM = 16
# Surroundings that one task compares at a time, and from how many on those of one core are counted instead.
TOGETHER = 5000


def find_anchors(docs: DataFrame) -> DataFrame:
    """``(doc, core, whole, at, left, right)`` per anchor of ``(doc, text)`` rows.

    The anchor at byte ``at`` has the strings that start ``right`` to ``left`` bytes before it. ``core`` and ``whole`` are
    hashes of its core and of all bytes in its strings.
    """
    def anchors(texts: list[bytes | None]) -> tuple:
        rows, columns = [], [[] for _ in range(5)]
        for row, text in enumerate(texts):
            count = len(text or b"") - REPEAT + 1
            if count < 1:
                continue
            sums, places = running_sums(np.frombuffer(text, np.uint8)), np.arange(count + SPREAD - 1)
            nearest = window_minima(part_hashes(sums, places, places + GRAM), SPREAD)
            first = np.flatnonzero(np.diff(nearest, prepend=-1))
            last, at = np.append(first[1:], count) - 1, nearest[first]
            reach = ((at - first) * SPREAD + at - last).astype(np.uint64)
            whole = mixed(part_hashes(sums, first, last + REPEAT) + reach)
            rows.append(np.full(len(at), row))
            values = part_hashes(sums, at, at + CORE).view(np.int64), whole.view(np.int64), at, at - first, at - last
            for kept, value in zip(columns, values):
                kept.append(value)
        if not rows:
            return [], [[]] * 5
        return np.concatenate(rows), [np.concatenate(c) for c in columns]

    fields = [T.StructField(n, T.LongType()) for n in ("core", "whole")]
    fields += [T.StructField(n, T.IntegerType()) for n in ("at", "left", "right")]
    return expand_texts(docs, anchors, fields, "text", ["doc"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(doc, spans)``: byte ranges ``(start, end)`` of repeated strings per ``doc``, not merged yet."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    folder = work_dir(spark, "repeated-anchors")
    anchors = _stored(find_anchors(docs), f"{folder}/all")
    cores = anchors.groupBy("core").agg(
        F.count("*").alias("anchors"), (F.min("whole") == F.max("whole")).alias("alike")
    ).where("anchors > 1").drop("anchors")
    # Both sides come from files, so that the join can split a core with very many anchors over several tasks.
    shared = _stored(anchors.join(_stored(cores, f"{folder}/cores"), "core"), f"{folder}/repeated")

    sample = F.min(F.struct("doc", "at", "left", "right")).alias("one")
    kinds = shared.where("not alike").groupBy("core", "whole").agg(F.count("*").alias("members"), sample).checkpoint()
    runs = kinds.where("members > 1").select("core", "whole", F.col("one.right").alias("low"), F.col("one.left").alias("high"))
    runs = runs.union(_compared(kinds, docs))
    partly = shared.where("not alike").join(runs, ["core", "whole"]).select("doc", "at", "low", "high")
    fully = shared.where("alike").select("doc", "at", F.col("right").alias("low"), F.col("left").alias("high"))
    span = F.struct((F.col("at") - F.col("high")).alias("start"), (F.col("at") - F.col("low") + REPEAT).alias("end"))
    return fully.union(partly).groupBy("doc").agg(F.collect_set(span).alias("spans"))


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _compared(kinds: DataFrame, docs: DataFrame) -> DataFrame:
    """``(core, whole, low, high)``: which strings around a core occur in two different surroundings."""
    per_core = kinds.groupBy("core").agg(F.count("*").alias("kinds"))
    text = F.col("text").cast("binary")
    at, left, right = (F.col(f"one.{n}") for n in ("at", "left", "right"))
    around = (
        kinds.join(per_core, "core").withColumn("doc", F.col("one.doc")).join(docs, "doc")
        .select(
            "core", "whole", "kinds", right.alias("right"), left.alias("left"),
            F.substring(text, at - left + 1, left).alias("before"),
            F.substring(text, at + CORE + 1, SPREAD - 1 - right).alias("after"),
        )
    )
    tasks = max(1, -(-kinds.count() // TOGETHER))
    few = around.where(F.col("kinds") <= TOGETHER).withColumn("task", F.pmod(F.xxhash64("core"), F.lit(tasks)))
    result = "core long, whole long, low int, high int"
    return few.groupBy("task").applyInPandas(_repeated_runs, result).union(_counted(around.where(F.col("kinds") > TOGETHER)))


def _counted(around: DataFrame) -> DataFrame:
    """The same for cores with very many surroundings, string by string."""
    back = F.explode(F.sequence("right", "left")).alias("back")
    strings = around.select("core", "whole", "left", "before", "after", back)
    head = F.substring("before", F.col("left") - F.col("back") + 1, F.col("back"))
    tail = F.substring("after", F.lit(1), SPREAD - 1 - F.col("back"))
    strings = strings.select("core", "whole", "back", F.xxhash64("core", "back", head, tail).alias("string"))
    repeated = strings.groupBy("string").agg(F.count("*").alias("times")).where("times > 1")
    return strings.join(repeated, "string").select("core", "whole", F.col("back").alias("low"), F.col("back").alias("high"))


def _repeated_runs(around: pd.DataFrame) -> pd.DataFrame:
    """Runs of strings, as distances before the anchor, that two of the surroundings have in common."""
    cores = pd.factorize(around["core"])[0] + 256
    symbols, owner, place = [], [], []
    for row, (core, before, after) in enumerate(zip(cores, around["before"], around["after"])):
        end = len(cores) + 256 + row  # another end for each sequence, so that nothing matches across
        sequence = np.concatenate([np.frombuffer(before, np.uint8), [core], np.frombuffer(after, np.uint8), [end]])
        symbols.append(sequence.astype(np.int64))
        owner.append(np.full(len(sequence), row))
        place.append(np.arange(len(sequence)))
    owner, place = np.concatenate(owner), np.concatenate(place)
    starts = np.sort(repeated_starts(np.concatenate(symbols), SPREAD))
    starts = starts[place[starts] <= (around["left"] - around["right"]).to_numpy()[owner[starts]]]
    breaks = np.flatnonzero((np.diff(starts) != 1) | (np.diff(owner[starts]) != 0)) + 1 if len(starts) else []
    first = starts[np.concatenate([[0], breaks]).astype(int)] if len(starts) else starts
    last = starts[np.concatenate([breaks, [len(starts)]]).astype(int) - 1] if len(starts) else starts
    rows = around.iloc[owner[first]]
    return pd.DataFrame({
        "core": rows["core"].to_numpy(), "whole": rows["whole"].to_numpy(),
        "low": rows["left"].to_numpy() - place[last], "high": rows["left"].to_numpy() - place[first],
    })


def repeated_starts(symbols: np.ndarray, length: int) -> np.ndarray:
    """Positions in ``symbols`` where a string of ``length`` begins that begins elsewhere too.

    No two suffixes may be equal up to the end, which a last symbol of its own for each sequence ensures.
    """
    order = _suffix_order(symbols)
    transform = symbols[order - 1]
    # Rank of each suffix without its first symbol: the transform's stable order, read backwards.
    shorter = np.argsort(transform, kind="stable")
    differs = np.concatenate([[True], np.diff(symbols[order]) != 0])
    undecided = np.flatnonzero(~differs)
    own, above = shorter[undecided], shorter[undecided - 1]
    for _ in range(1, length):
        if not len(undecided):
            break
        # Neighbours share one symbol more than the least that is shared between the same suffixes without the first.
        passed = np.cumsum(differs, dtype=np.int32)
        apart = passed[own] > passed[above]
        differs[undecided[apart]] = True
        undecided, own, above = undecided[~apart], own[~apart], above[~apart]
    return np.unique(np.concatenate([order[undecided], order[undecided - 1]]))


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes, sorted, by doubling the length that is compared.

    The first comparison takes as many symbols at once as fit a 64-bit number. Sorts needn't be stable, since equal
    values share a rank.
    """
    rank, count = np.unique(symbols, return_inverse=True)[1] + 1, len(symbols)
    bits = int(rank.max(initial=1)).bit_length()
    step = max(1, 62 // bits)
    padded, value = np.concatenate([rank, np.zeros(step, rank.dtype)]), np.zeros(count, np.int64)
    for ahead in range(step):
        value = value << bits | padded[ahead : ahead + count]
    while True:
        order = np.argsort(value)
        fresh = np.concatenate([[0], np.cumsum(np.diff(value[order]) != 0)])
        if fresh[-1] == count - 1:
            return order
        rank = np.empty_like(fresh)
        rank[order] = fresh
        follower = np.concatenate([rank[step:] + 1, np.zeros(min(step, count), rank.dtype)])
        value = rank * (count + 1) + follower
        step *= 2


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, kept, removed)`` for every row of ``docs``: the bytes that stay, and the ranges that went.

    ``kept`` is binary, since a repeated string may begin or end inside a character; ``removed`` holds merged ``(start, end)``
    ranges of the original. Whether a string is repeated is judged on all original texts, the same text
    included; strings never run from one text into another. NULL texts count as empty. Strings are told
    apart by 64-bit hashes of at least their core, so a wrong match needs two equal ones.
    """
    marked = docs.select(column(key).alias("key"), column(text).alias("text"), F.xxhash64(column(key), column(text)).alias("doc"))
    texts = marked.select("doc", "text")
    spans = repeated_spans(texts)
    keys = marked.groupBy("doc").agg(F.first("key").alias("key"))
    both = texts.join(keys.join(spans, "doc", "left"), "doc").select("key", "text", "spans")
    range_type = T.ArrayType(T.StructType([T.StructField(n, T.IntegerType()) for n in ("start", "end")]))
    schema = T.StructType([both.schema["key"], T.StructField("kept", T.BinaryType()), T.StructField("removed", range_type)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(schema)
        for batch in batches:
            kept, removed = [], []
            for value, spans in zip(batch.column(1), batch.column(2)):
                whole, ranges, pieces, end = (value.as_py() or "").encode(), [], [], 0
                for span in sorted((s["start"], s["end"]) for s in spans.as_py() or []):
                    if ranges and span[0] <= ranges[-1]["end"]:
                        ranges[-1]["end"] = max(span[1], ranges[-1]["end"])
                    else:
                        ranges.append({"start": span[0], "end": span[1]})
                for span in ranges:
                    pieces.append(whole[end : span["start"]])
                    end = span["end"]
                kept.append(b"".join([*pieces, whole[end:]]))
                removed.append(ranges)
            values = [pa.array(v, f.type) for v, f in zip((kept, removed), list(types)[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *values], schema=types)

    return both.mapInArrow(cut, schema).withColumnRenamed("key", key)


def repeated_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document goes as repeats of 400 bytes or more, and a digest of what stays."""
    cut = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return cut.select(
        "doc_id", (F.length("kept") + size).alias("n_bytes"), size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
