"""From raw documents to packed training sequences.

``run`` applies the stages in order. Each works on all rows the one before it kept, and its result is
written as Parquet to the shared folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.decontamination import drop_contaminated
from fleetlens.llm.mixing import mix_documents
from fleetlens.llm.packing import pack_tokens
from fleetlens.llm.quality import keep_good_quality
from fleetlens.llm.simhash import keep_one_of_each_group
from fleetlens.llm.tokens import BytePairTokenizer
from fleetlens.session import work_dir


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked."""
    return keep_one_of_each_group(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that benchmark passages don't contaminate."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of all sources in their target proportions, repeated where a source is short."""
    return mix_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in training sequences of equal length."""
    return pack_tokens(docs, BytePairTokenizer.from_file())


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_text),
    ("source mixing", mixed_sources),
    ("token packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed training sequences from ``documents``, ``labels`` and ``benchmark`` in ``sf_dir``."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
