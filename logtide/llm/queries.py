"""Ready-made queries over a folder of tables, ``f(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.components import cut_lineage
from logtide.llm.dataset_manifest import dataset_manifest, folded_root, proof_digests, row_digest
from logtide.llm.decontamination import find_benchmark_text
from logtide.llm.embedding_dedup import embedding_groups
from logtide.llm.language_id import fit_language_model, predict_languages
from logtide.llm.license_scan import scan_licenses
from logtide.llm.personal_data import find_personal_data
from logtide.llm.quality_rules import judge_quality
from logtide.llm.simhash_dedup import simhash_groups
from logtide.llm.source_mixing import DomainClassifier, fit_domains, mixing_rates
from logtide.llm.token_output import token_output
from logtide.llm.url_filter import judge_urls, rule_table
from logtide.llm.vector_codes import encode_vectors
from logtide.sources.tables import read_table

URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
#: Wanted share of tokens per domain.
TARGET_WEIGHTS = {"good": 0.90, "poor": 0.08, "toxic": 0.02}
#: A document is held out of training if this is 0.
FOLD = "pmod(crc32(cast(doc_id as string)), 5)"


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def domain_model(spark: SparkSession, tables_dir: str, documents: DataFrame) -> DomainClassifier:
    """Tells good, poor and toxic texts apart, trained on the table ``labels``; toxic is the stronger label."""
    domain = F.expr("case when toxic = 1 then 'toxic' when quality = 1 then 'good' when quality = 0 then 'poor' end")
    return fit_domains(documents, read_table(spark, tables_dir, "labels").select("doc_id", domain.alias("domain")))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of ``embeddings`` at a cosine of 0.95 or more."""
    return embedding_groups(read_table(spark, tables_dir, "embeddings"), cosine=0.95)


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule and verdict of every page's URL."""
    return judge_urls(read_table(spark, tables_dir, "pages"), rule_table(spark, URL_RULES))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit_language_model(documents.where(f"{FOLD} <> 0"))
    held_out = F.expr(f"{FOLD} = 0").alias("held_out")
    return predict_languages(documents, model).select("doc_id", held_out, "lang_pred", "score")


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that the domains reach TARGET_WEIGHTS."""
    documents = read_table(spark, tables_dir, "documents")
    return mixing_rates(documents, domain_model(spark, tables_dir, documents), TARGET_WEIGHTS)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, tables_dir, "documents"))


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of every document."""
    groups = simhash_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token shards and sums up what the shards hold."""
    return token_output(read_table(spark, tables_dir, "documents"), tokenizer_file())


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document occurs in ``benchmark``."""
    return find_benchmark_text(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in ``documents``."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 16-byte code for every vector of ``embeddings``, with its error and that of its label."""
    coded, books = encode_vectors(read_table(spark, tables_dir, "embeddings"))
    coded = cut_lineage(coded)
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    sums = coded.groupBy(F.col("label").alias("own_label")).agg(F.sum("error").alias("label_error"))
    digest = F.lit(books.digest() if books else None).cast("string").alias("codebooks_sha256")
    return coded.join(sums, F.col("label").eqNullSafe(F.col("own_label"))).select("vec_id", code.alias("code"), "error", "label_error", digest)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document; its source counts as its host."""
    return judge_quality(read_table(spark, tables_dir, "documents"))


def verified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of ``documents``, and which of them would pass if every fifth text were lower-cased."""
    text = F.when(F.expr(f"{FOLD} = 0"), F.translate("text", string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.col("text"))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", row_digest(*fields, F.col("text")).alias("leaf"), row_digest(*fields, text).alias("shown")
    )
    folded = dataset_manifest(leaves).withColumn("folded_root", folded_root(F.col("shown"), F.col("proof")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(proof_digests(F.col("proof")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
