"""Structured Streaming ingestion of delivered feed files.

A feed folder is read as a file stream (oldest files first).  Each micro-batch
is handled by :func:`_process_batch`, which

* drops rows without an order id or date, or dated after their file landed,
  into a side table;
* drops late rows: dated more than ``lateness_days`` before the greatest
  order date of rows in earlier files of the feed (earlier micro-batches and
  earlier files of the same micro-batch, in ``(received_at, file_name)`` order);
* appends the on-time rows to an append-only log.

Every write of a micro-batch goes to a folder named by its batch id and is an
overwrite, so a batch re-run after a failure replaces its own output and the
stream neither loses nor repeats a file.  Because the lateness bound is
carried per file, the result does not depend on how files are grouped into
micro-batches.  The latest on-time row per order and the daily revenue are
then aggregations over the log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import MONEY_SUM

ORDER = ["received_at", "file_name", "line_no"]
KEPT_COLUMNS = [
    "order_src_id",
    "order_dt",
    "product_src_id",
    "buyer_src_id",
    "branch_src_id",
    "revenue",
    "product_cost",
    "profit",
    "file_name",
    "line_no",
    "received_at",
]


@dataclass(frozen=True)
class StreamPaths:
    """Folders one feed stream writes under ``root``."""

    root: str

    @property
    def on_time(self) -> str:
        return f"{self.root}/on_time"

    @property
    def side(self) -> str:
        return f"{self.root}/side"

    @property
    def progress(self) -> str:
        return f"{self.root}/progress"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _process_batch(batch: DataFrame, batch_id: int, paths: StreamPaths, lateness_days: int) -> None:
    spark = batch.sparkSession
    rows = batch.select(*KEPT_COLUMNS)
    landed = F.to_date("received_at")
    keyless = F.col("order_src_id").isNull() | F.col("order_dt").isNull() | (F.col("order_dt") > landed)
    valid = rows.where(~keyless)
    # Greatest order date of earlier batches, from their progress records.
    progress = _read_or_none(spark, paths.progress)
    if progress is not None:
        earlier = progress.where(F.col("batch_id") < batch_id).agg(F.max("max_dt").alias("_prior"))
    else:
        earlier = spark.range(1).select(F.lit(None).cast("date").alias("_prior"))
    # Per file of this batch, the greatest date of earlier files in the batch.
    files = valid.groupBy("received_at", "file_name").agg(F.max("order_dt").alias("_fmax"))
    w = Window.orderBy("received_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("_before", F.max("_fmax").over(w)).crossJoin(earlier).select(
        "file_name", F.greatest("_before", "_prior").alias("_bound")
    )
    judged = valid.join(files, "file_name", "left")
    late = F.col("_bound").isNotNull() & (F.col("order_dt") < F.date_sub("_bound", lateness_days))
    on_time = judged.where(~late).select(*KEPT_COLUMNS)
    side = rows.where(keyless).withColumn("reason", F.lit("keyless_or_future")).unionByName(
        judged.where(late).select(*KEPT_COLUMNS).withColumn("reason", F.lit("late"))
    )
    on_time.write.mode("overwrite").parquet(f"{paths.on_time}/batch_id={batch_id}")
    side.write.mode("overwrite").parquet(f"{paths.side}/batch_id={batch_id}")
    valid.agg(F.max("order_dt").alias("max_dt")).write.mode("overwrite").parquet(
        f"{paths.progress}/batch_id={batch_id}"
    )


def run_feed_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    out_root: str,
    lateness_days: int = 3,
    max_files_per_trigger: int = 50,
) -> StreamPaths:
    """Read ``source_dir`` as a file stream to its end and return where the results are.

    Restarting with the same ``out_root`` resumes from the checkpoint.
    """
    paths = StreamPaths(out_root)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: _process_batch(df, bid, paths, lateness_days))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return paths


def _on_time_rows(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(paths.on_time).drop("batch_id")


def latest_on_time(spark: SparkSession, paths: StreamPaths, entity: str) -> DataFrame:
    """The last on-time row per order in ``(received_at, file_name, line_no)`` order."""
    rows = _on_time_rows(spark, paths)
    payload = F.struct(*[c for c in KEPT_COLUMNS if c not in ("order_src_id", "received_at")])
    latest = rows.groupBy("order_src_id").agg(F.max_by(payload, F.struct(*ORDER)).alias("_r"))
    return latest.select(
        F.lit(entity).alias("source_entity"),
        "order_src_id",
        "_r.order_dt",
        "_r.product_src_id",
        "_r.buyer_src_id",
        "_r.branch_src_id",
        "_r.revenue",
        "_r.product_cost",
        "_r.profit",
        "_r.file_name",
        "_r.line_no",
    )


def daily_revenue(spark: SparkSession, paths: StreamPaths, entity: str) -> DataFrame:
    """Orders and revenue per order date, each order counted once with its first on-time row."""
    rows = _on_time_rows(spark, paths)
    first = rows.groupBy("order_src_id").agg(F.min_by(F.struct("order_dt", "revenue"), F.struct(*ORDER)).alias("_r"))
    return first.groupBy(F.col("_r.order_dt").alias("order_dt")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_r.revenue").cast(MONEY_SUM).alias("revenue")
    ).select(F.lit(entity).alias("source_entity"), "order_dt", "orders", "revenue")
