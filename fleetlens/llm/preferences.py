"""Preference pairs as a shared prompt and two completions with loss masks.

A pair has a chosen and a rejected conversation. The turns that both begin with are rendered once, as
the prompt; what follows is each side's completion. Only what the assistant says in a completion counts
towards the loss.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.text import column
from fleetlens.llm.tokens import BytePairTokenizer

TURN = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
TURN_END = "<|end|>\n"


def conversation_turns(turns: DataFrame, key: str = "conv_id", into: str = "turns") -> DataFrame:
    """One row per conversation with its turns in order; of rows that repeat a turn number and differ, all stay.

    Exact repeats of a row count once. Rows with a NULL turn number come first, in order of role and text.
    """
    rows = turns.select(column(key), "turn", "role", "text").distinct()
    ordered = F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"), "role", "text")))
    said = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy(column(key)).agg(said.alias(into))


def format_preferences(pairs: DataFrame, tokenizer: BytePairTokenizer, key: str = "pair_id") -> DataFrame:
    """Token ids of prompt and completions, with masks, from ``key``, ``chosen`` and ``rejected``.

    ``chosen`` and ``rejected`` are arrays of ``(role, text)``. The result has ``key``, ``prompt_turns`` (turns in the
    shared prompt), ``prompt`` (its text), ``prompt_ids``, and per side ``<side>_ids`` and ``<side>_mask`` (1: counts towards
    the loss). Equal conversations have empty completions. NULL conversations count as empty ones, a NULL
    role as ``user`` and a NULL text as an empty one.
    """
    chosen, rejected = (F.coalesce(column(c).cast(T.ArrayType(TURN)), F.array().cast(T.ArrayType(TURN))) for c in ("chosen", "rejected"))
    sides = pairs.select(column(key).alias("key"), chosen.alias("chosen"), rejected.alias("rejected"))
    differs = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b)), False)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int")
    cut = sides.withColumn("prompt_turns", shared)
    rest = {
        side: F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side) - F.col("prompt_turns"), F.lit(0)))
        for side in ("chosen", "rejected")
    }
    prompt = F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("prompt_turns")), _rendered), "")
    rendered = cut.select(
        "key", "prompt_turns", prompt.alias("prompt"), *[F.transform(turns, _pieces).alias(side) for side, turns in rest.items()]
    )
    return _tokenized(rendered, tokenizer).withColumnRenamed("key", key)


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("user")), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))


def _rendered(turn: Column) -> Column:
    return F.concat(_header(turn), _body(turn))


def _pieces(turn: Column) -> Column:
    """Header, body, and whether the assistant speaks."""
    speaks = F.coalesce(turn["role"] == "assistant", F.lit(False))
    return F.struct(_header(turn).alias("header"), _body(turn).alias("body"), speaks.alias("speaks"))


def _tokenized(rendered: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    ids, mask = T.ArrayType(T.IntegerType()), T.ArrayType(T.ByteType())
    schema = T.StructType([
        rendered.schema["key"], T.StructField("prompt_turns", T.IntegerType()), T.StructField("prompt", T.StringType()),
        T.StructField("prompt_ids", ids), T.StructField("chosen_ids", ids), T.StructField("chosen_mask", mask),
        T.StructField("rejected_ids", ids), T.StructField("rejected_mask", mask),
    ])

    def completion(turns: list[dict]) -> tuple[list[int], list[int]]:
        tokens, counts = [], []
        for turn in turns:
            for part, speaks in ((turn["header"], 0), (turn["body"], int(turn["speaks"]))):
                new = tokenizer.encode(part)
                tokens += new
                counts += [speaks] * len(new)
        return tokens, counts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, turns, prompts, chosen, rejected = batch.columns
            encoded = [tokenizer.encode(p) for p in prompts.to_pylist()]
            sides = [[completion(t) for t in side.to_pylist()] for side in (chosen, rejected)]
            made = [pa.array(encoded, pa.list_(pa.int32()))]
            for side in sides:
                made.append(pa.array([t for t, _ in side], pa.list_(pa.int32())))
                made.append(pa.array([m for _, m in side], pa.list_(pa.int8())))
            yield pa.RecordBatch.from_arrays([key, turns, prompts, *made], names=schema.names)

    return rendered.mapInArrow(run, schema)
