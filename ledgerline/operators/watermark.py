"""Batch high-water marks kept in a small load-state table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import NEVER_LOADED

STATE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("last_order_date", T.DateType()),
        T.StructField("inserted_rows", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)


def seed_state(spark: SparkSession, state: DataFrame | None, tables: list[str]) -> DataFrame:
    """One PENDING row per tracked table, added only where the table has none."""
    seed = spark.createDataFrame(
        [(t, dt.date.fromisoformat(NEVER_LOADED), 0, "PENDING", None) for t in tables], STATE_SCHEMA
    )
    if state is None:
        return seed
    return state.unionByName(seed.join(state.select("table_name"), "table_name", "left_anti"))


def watermark_from_state(state: DataFrame, table: str) -> dt.date:
    """The stored high-water date of a table; 1900-01-01 means load everything."""
    row = state.where(F.col("table_name") == table).agg(F.max("last_order_date").alias("m")).first()
    value = row["m"] if row is not None else None
    return value if value is not None else dt.date.fromisoformat(NEVER_LOADED)


def watermark_from_target(target: DataFrame, col: str):
    """The target's own mark, ``max(col)`` (an order date or a load time); None while it is empty."""
    return target.agg(F.max(col).alias("m")).first()["m"]


def watermark_filter(df: DataFrame, col: str, wm: Column | dt.date, inclusive: bool = True) -> DataFrame:
    """Rows dated at (``>=``) or after (``>``) the mark; NULL dates drop out.

    Pass the mark as a literal so the predicate reaches Parquet statistics.
    """
    mark = wm if isinstance(wm, Column) else F.lit(wm)
    return df.where(F.col(col) >= mark) if inclusive else df.where(F.col(col) > mark)


def watermark_advance(state: DataFrame, table: str, new_mark: dt.date | None, rows: int) -> DataFrame:
    """Record a successful load: the new mark (kept when None), its row count and SUCCESS."""
    hit = F.col("table_name") == table
    mark = F.col("last_order_date") if new_mark is None else F.lit(new_mark)
    return state.withColumns(
        {
            "last_order_date": F.when(hit, mark).otherwise(F.col("last_order_date")),
            "inserted_rows": F.when(hit, F.lit(rows)).otherwise(F.col("inserted_rows")),
            "status": F.when(hit, F.lit("SUCCESS")).otherwise(F.col("status")),
            "error_message": F.when(hit, F.lit(None).cast("string")).otherwise(F.col("error_message")),
        }
    )


def load_failure_record(state: DataFrame, table: str, error: str) -> DataFrame:
    """Mark a load FAILED with its error text; the mark and count stay."""
    hit = F.col("table_name") == table
    return state.withColumns(
        {
            "status": F.when(hit, F.lit("FAILED")).otherwise(F.col("status")),
            "error_message": F.when(hit, F.lit(error)).otherwise(F.col("error_message")),
        }
    )
