"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Two fingerprints at most ``max_bits`` bits apart can't differ by more than that in their distance to
any third fingerprint. So each fingerprint gets a table row with its Hamming distances to a set of
reference fingerprints (pivots). Candidate pairs whose rows differ by more than ``max_bits`` in any
coordinate are discarded, and the rest are verified bit by bit.

Candidates share 32 of their 64 bits: the bits are cut into four blocks, and with at most two bits
changed, at least two blocks stay whole. Where very many fingerprints share those 32 bits, pairs
would grow with the square of the group. Such fingerprints are linked through midpoints instead:
two fingerprints are at most two bits apart exactly if some 64-bit value is at most one bit from
each, and at most 65 fingerprints are that near to a value. Both ways find every link.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.text import LOWER, column, free_name, map_texts
from fleetlens.operators.components import connected_components
from fleetlens.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
PIVOTS = 16
PAIRS_UP_TO = 64


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text, as a signed integer.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A bit is set if more
    than half of the shingle hashes (XXH64) have it. A text of fewer words is one shingle; a NULL
    text or one without words has fingerprint 0.
    """
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    runs = zip(*[words[i:] for i in range(shingle_words)]) if len(words) > shingle_words else [words]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), map(b" ".join, runs)), "<u8")
    ones = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(
    docs: DataFrame, carry: Sequence[str], text: str = "text", shingle_words: int = SHINGLE_WORDS,
    into: str = "fingerprint",
) -> DataFrame:
    """The ``carry`` columns of ``docs`` and each text's fingerprint as a bigint."""
    return map_texts(
        docs, lambda texts: [[simhash(t, shingle_words) for t in texts]], [T.StructField(into, T.LongType())],
        text=text, carry=carry,
    )


def fingerprint_groups(prints: DataFrame, max_bits: int = MAX_BITS, pairs_up_to: int = PAIRS_UP_TO) -> DataFrame:
    """``(fingerprint, component)`` for every fingerprint linked to another one.

    ``component`` is the smallest fingerprint reachable over links of at most ``max_bits`` bits (0, 1 or
    2). Fingerprints without a link are not in the result. ``pairs_up_to`` only chooses how a link
    is found, never whether.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("links of more than two bits aren't supported")
    if max_bits == 0:
        return prints.select("fingerprint", F.col("fingerprint").alias("component")).limit(0)
    distinct = prints.select("fingerprint").where("fingerprint is not null").distinct()
    blocks = distinct.select("fingerprint", F.explode(F.array(*_block_pairs())).alias("shared"))
    sizes = blocks.groupBy("shared").agg(F.count("*").alias("members")).where("members > 1")
    grouped = blocks.join(sizes, "shared")
    pairs = _close_pairs(grouped.where(F.col("members") <= pairs_up_to), max_bits)
    crowded = grouped.where(F.col("members") > pairs_up_to).select("fingerprint").distinct()
    links = pairs.union(_midpoint_links(crowded, max_bits))
    return connected_components(links, "left", "right").withColumnRenamed("node", "fingerprint")


def _block_pairs() -> list[Column]:
    """For each two of the four 16-bit blocks: which two, and their bits. Distinct per choice of blocks."""
    block = [F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF)) for i in range(4)]
    return [
        F.struct(F.lit(n).cast("byte").alias("blocks"), (block[i] * 65536 + block[j]).alias("bits"))
        for n, (i, j) in enumerate(combinations(range(4), 2))
    ]


def _close_pairs(grouped: DataFrame, max_bits: int) -> DataFrame:
    """Pairs in the same group that survive the pivot distance table and are truly that close."""
    pivots = [xxhash.xxh64_intdigest(f"pivot {i}".encode()) - 2**63 for i in range(PIVOTS)]
    table = F.array(*[F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(p))).cast("byte") for p in pivots])
    rows = grouped.select("shared", "fingerprint", table.alias("distances"))
    a, b = rows.alias("a"), rows.alias("b")
    apart = F.greatest(*[F.abs(F.col("a.distances")[i] - F.col("b.distances")[i]) for i in range(PIVOTS)])
    candidates = a.join(b, (F.col("a.shared") == F.col("b.shared")) & (F.col("a.fingerprint") < F.col("b.fingerprint")))
    survivors = candidates.where(apart <= max_bits)
    exact = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits
    return survivors.where(exact).select(F.col("a.fingerprint").alias("left"), F.col("b.fingerprint").alias("right"))


def _midpoint_links(crowded: DataFrame, max_bits: int) -> DataFrame:
    """Links among fingerprints that share a value at most one bit away, at most 64 per value."""
    flipped = [F.col("fingerprint").bitwiseXOR(F.lit((1 << i) - (1 << 64 if i == 63 else 0))) for i in range(64)]
    near = crowded.select("fingerprint", F.explode(F.array("fingerprint", *flipped)).alias("midpoint"))
    groups = near.groupBy("midpoint").agg(F.collect_list("fingerprint").alias("members"))
    if max_bits == 1:
        groups = groups.where(F.array_contains("members", F.col("midpoint")))
        first = F.col("midpoint")
    else:
        first = F.array_min("members")
    return groups.where(F.size("members") > 1).select(first.alias("left"), F.explode("members").alias("right")).where(
        "left <> right"
    )


def near_duplicate_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(key, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest key reachable over linked fingerprints, the row's own included; it
    is NULL only where all keys of a group are NULL. Rows with equal keys or texts each keep a row.
    """
    checkpoint_root(docs.sparkSession)
    keyed = docs.select(column(key).alias("key"), column(text).alias("text"))
    prints = fingerprints(keyed, ["key"], shingle_words=shingle_words).checkpoint()
    grouped = _with_component(prints, max_bits)
    smallest = grouped.groupBy("component").agg(F.min("key").alias("component_id"))
    return grouped.join(smallest, "component").select(F.col("key").alias(key), "fingerprint", "component_id")


def _with_component(prints: DataFrame, max_bits: int) -> DataFrame:
    linked = fingerprint_groups(prints, max_bits)
    return prints.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def keep_one_of_each_group(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one with the smallest key.

    Rows that share that key and differ in text are told apart by a hash of the text, NULL keys come last,
    and of rows equal in both one stays. The columns are those of ``docs``.
    """
    checkpoint_root(docs.sparkSession)
    row = free_name(docs, "row")
    identity = F.struct(
        column(key).isNull().alias("no_key"), column(key).alias("key"), F.xxhash64(column(text)).alias("text_hash")
    )
    marked = docs.select("*", identity.alias(row))
    prints = fingerprints(marked, [row], text=text, shingle_words=shingle_words).checkpoint()
    grouped = _with_component(prints.withColumnRenamed(row, "row"), max_bits)
    kept = grouped.groupBy("component").agg(F.min("row").alias("row")).select("row")
    return _semi_join_once(docs, marked, kept, row)


def _semi_join_once(docs: DataFrame, marked: DataFrame, kept: DataFrame, row: str) -> DataFrame:
    hashed = F.xxhash64(f"{row}.key", f"{row}.text_hash")
    number = free_name(marked, "number")
    mark = free_name(marked, "hashed")
    wanted = kept.select(F.xxhash64("row.key", "row.text_hash").alias(mark))
    found = marked.withColumn(mark, hashed).join(wanted, mark, "left_semi")
    first = found.withColumn(number, F.row_number().over(Window.partitionBy(mark).orderBy(mark)))
    return first.where(F.col(number) == 1).select(*[column(c) for c in docs.columns])


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = near_duplicate_documents(docs)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
