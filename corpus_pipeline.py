"""Prepares ``documents`` for training a language model, stage by stage.

Each stage gets what its predecessor kept, stored as Parquet in the shared
folder, and returns rows with the same columns.  The last stage writes token
shards and returns a summary of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.llm.decontamination import drop_contaminated
from logtide.llm.language_id import fit_language_model, keep_identified
from logtide.llm.queries import TARGET_WEIGHTS, domain_model, tokenizer_file
from logtide.llm.simhash_dedup import drop_near_copies
from logtide.llm.source_mixing import mix_documents
from logtide.llm.token_output import token_output
from logtide.session import fresh_dir
from logtide.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are in no known language."""
    return keep_identified(docs, fit_language_model(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_copies(docs, shingle_words=3, max_bits=2)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold passages of ``benchmark``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Uses documents less or more often, so that good, poor and toxic text reach their weights."""
    return mix_documents(docs, domain_model(spark, sf_dir, docs), TARGET_WEIGHTS)


def as_token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes token shards and returns one row per document in them."""
    return token_output(docs, tokenizer_file())


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", without_near_copies),
    ("benchmark decontamination", without_benchmark_text),
    ("source mixing", mixed_to_targets),
    ("token output", as_token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
