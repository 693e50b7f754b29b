"""Readers for the delivered order feeds, the run schedule and operator fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import FeedSpec

FEED_TABLES = {"LOCAL": "local_orders_feed", "GLOBAL": "intl_orders_feed"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the input folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str, spec: FeedSpec) -> DataFrame:
    """Delivered feed lines in the staged column names, with file lineage.

    The international feed's ``region`` is staged as ``city``.  Shipping
    columns exist only in the international feed; they are NULL in lines of
    the older 15-column files.
    """
    raw = read_table(spark, data_dir, FEED_TABLES[spec.entity])
    renames = {f: s for f, s in zip(spec.feed_place, spec.place) if f != s}
    if renames:
        raw = raw.withColumnsRenamed(renames)
    return raw.select(*spec.feed_columns, "file_name", "line_no", "received_at")


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The schedule of load runs: ``run_id``, ``run_ts``, ``triggered_by``."""
    return read_table(spark, data_dir, "load_runs").select("run_id", "run_ts", "triggered_by")


def read_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operators' manual corrections."""
    return read_table(spark, data_dir, "manual_fixes")


def with_entity(df: DataFrame, spec: FeedSpec) -> DataFrame:
    return df.withColumn("source_entity", F.lit(spec.entity))
