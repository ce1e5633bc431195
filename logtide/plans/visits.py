"""Queries over visit lines and the visitor blocklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.operators import blocklist as bl
from logtide.session import fresh_dir
from logtide.sources.tables import read_table


def _keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bl.key_by_field(read_table(spark, tables_dir, "visit_lines"))


def _blocked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bl.blocked_keys(read_table(spark, tables_dir, "blocklist"))


def key_by_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visit keyed by the second comma-separated field of its line."""
    return _keyed(spark, tables_dir).select("visit_id", "key", "line")


def filter_blocklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits whose visitor is not blocked, lines unchanged."""
    kept = bl.filter_blocklist(_keyed(spark, tables_dir), _blocked(spark, tables_dir))
    return kept.select("visit_id", "key", "line")


def blocklist_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits that cannot be keyed, written to a new quarantine table and read back."""
    path = fresh_dir(spark, "visit-quarantine")
    bl.blocklist_rejects(_keyed(spark, tables_dir)).select("visit_id", "line").write.parquet(path)
    return spark.read.schema("visit_id bigint, line string").parquet(path)


def blocked_visit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removed visits per day and blocked visitor."""
    return bl.blocked_visit_counts(_keyed(spark, tables_dir), _blocked(spark, tables_dir))


def visitor_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept visits per day and visitor."""
    return bl.visitor_daily_counts(_keyed(spark, tables_dir), _blocked(spark, tables_dir))
