"""Finding benchmark text in documents with Wu-Manber multi-pattern search over words.

Patterns are all windows of 13 consecutive words of the benchmark items. For every two adjacent words
that occur in a pattern, a shift table says how far the search may jump ahead; two words that occur
in none allow the longest jump, so most of a clean text is never looked at. Where no jump is
possible, the two words end some pattern: they select a bucket of patterns, and comparing the
document's own words with that bucket confirms an occurrence.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.text import column, free_name, map_texts
from fleetlens.session import checkpoint_root

WINDOW_WORDS = 13
BLOCK_WORDS = 2
# Benchmark text per search table, which takes about 160 times as many bytes of memory. A larger benchmark is
# searched for in several tables.
TABLE_CHARS = 2_000_000

# ASCII letters in lower case, digits and all bytes above ASCII make up words; the rest parts them.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)

_FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class PatternTable:
    """Shift table and pattern buckets for patterns of one length."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(BLOCK_WORDS, length)
        self.jump = length - self.block + 1
        self.shifts: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, set[int]]] = defaultdict(lambda: defaultdict(set))

    def add(self, pattern: tuple, item: int) -> None:
        for end in range(self.block, self.length + 1):
            block = pattern[end - self.block : end]
            self.shifts[block] = min(self.shifts.get(block, self.jump), self.length - end)
        self.buckets[pattern[-self.block :]][pattern].add(item)

    def freeze(self) -> PatternTable:
        self.buckets = {block: dict(patterns) for block, patterns in self.buckets.items()}
        return self

    def search(self, words: list[bytes]) -> Iterable[tuple[int, int, set[int]]]:
        """``(start, end, items)`` of every occurrence, in order."""
        end, block, jump, shifts = self.length, self.block, self.jump, self.shifts
        while end <= len(words):
            last = tuple(words[end - block : end])
            shift = shifts.get(last, jump)
            if shift:
                end += shift
                continue
            items = self.buckets[last].get(tuple(words[end - self.length : end]))
            if items:
                yield end - self.length, end, items
            end += 1


def pattern_tables(items: Iterable[tuple[int, bytes | None]], window_words: int = WINDOW_WORDS) -> list[PatternTable]:
    """Search tables for ``(number, text)`` items: one for full windows, one for each length of shorter items."""
    tables: dict[int, PatternTable] = {}
    for number, text in items:
        words = words_of(text)
        length = min(window_words, len(words))
        if length:
            table = tables.setdefault(length, PatternTable(length))
            for start in range(len(words) - length + 1):
                table.add(tuple(words[start : start + length]), number)
    return [table.freeze() for table in tables.values()]


def find_items(text: bytes | None, tables: Sequence[PatternTable]) -> tuple[int, list[tuple[int, int]], set[int]]:
    """Number of words, merged word ranges inside occurrences, and numbers of the items that occur."""
    words, items, spans = words_of(text), set(), []
    for table in tables:
        for start, end, found in table.search(words):
            items |= found
            spans.append((start, end))
    return len(words), merged(spans), items


def merged(spans: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    joined: list[tuple[int, int]] = []
    for start, end in sorted(map(tuple, spans)):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", carry: Sequence[str] | None = None,
    item: str = "item_id", item_text: str = "text", window_words: int = WINDOW_WORDS, into: str = "found",
    table_chars: int = TABLE_CHARS,
) -> DataFrame:
    """``docs`` (or its ``carry`` columns) with a struct ``into`` that tells what benchmark text each row holds.

    ``into`` has ``n_words``, ``spans`` (word ranges ``[start, end)`` inside occurrences, merged), ``items`` (distinct ids
    of the items that occur, as sorted strings), ``n_hit`` (words in ``spans``) and ``contaminated``: at least 5% of the
    words are hit. An item of fewer words than a window is searched for as a whole. Items without
    words match nothing, and a NULL item id is left out of ``items`` though its text counts.

    The benchmark is taken in parts of about ``table_chars`` characters, each a search table that goes to
    the tasks with one pass over the texts. Between passes the rows are checkpointed, so a task holds one search table
    at a time, however large the benchmark is.
    """
    checkpoint_root(docs.sparkSession)
    carry = docs.columns if carry is None else list(carry)
    parts_name = free_name(docs, "parts")
    source = column(item_text)
    total = benchmark.agg(F.sum(F.length(source))).first()[0] or 0
    parts = max(1, math.ceil(total / table_chars))
    slices = benchmark.select(column(item).cast("string"), source.cast("binary"), F.pmod(F.xxhash64(column(item), source), F.lit(parts)))
    names = [f"{parts_name}{n}" for n in range(parts)]
    frame = docs
    for number, name in enumerate(names):
        rows = slices.where(slices[2] == number).collect()
        ids = [row[0] for row in rows]
        tables = pattern_tables(((i, None if row[1] is None else bytes(row[1])) for i, row in enumerate(rows)), window_words)
        last = number == parts - 1
        kept = [c for c in carry if c != into] + names[:number] + ([] if last or text in carry else [text])
        frame = map_texts(frame, _search(tables, ids), [T.StructField(name, _FOUND)], text=text, carry=dict.fromkeys(kept))
        frame = frame if last else frame.checkpoint()
    return _combined(frame, [c for c in carry if c != into], names, into)


def _search(tables: Sequence[PatternTable], ids: Sequence[str | None]):
    def run(texts: list[bytes | None]) -> list[list[dict]]:
        found = []
        for text in texts:
            n_words, spans, items = find_items(text, tables)
            named = sorted({ids[i] for i in items} - {None})
            found.append({"n_words": n_words, "spans": spans, "items": named})
        return [found]

    return run


def _combined(frame: DataFrame, carry: Sequence[str], names: Sequence[str], into: str) -> DataFrame:
    """One struct from the findings of all search tables."""
    spans = F.array_sort(F.flatten(F.array(*[F.col(n)["spans"] for n in names])))
    # Words hit: each range counts from where the ranges before it have ended.
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("end")),
        lambda a, s: F.struct(
            (a["hit"] + F.greatest(s[1] - F.greatest(s[0], a["end"]), F.lit(0))).alias("hit"),
            F.greatest(a["end"], s[1]).alias("end"),
        ),
    )["hit"]
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(n)["items"] for n in names]))))
    n_words = F.col(names[0])["n_words"]
    found = F.struct(
        n_words.alias("n_words"), covered.alias("n_hit"), spans.alias("spans"), items.alias("items"),
        ((covered > 0) & (covered * 20 >= n_words)).alias("contaminated"),
    )
    return frame.select(*[column(c) for c in carry], found.alias(into))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that aren't contaminated by ``benchmark``, with the columns they came with."""
    name = free_name(docs, "found")
    found = find_benchmark_text(docs, benchmark, text=text, into=name)
    return found.where(~F.col(name)["contaminated"]).drop(name)


def benchmark_contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in every document, and whether they make it contaminated."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_benchmark_text(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), carry=["doc_id"])
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"), "found.contaminated",
    )
