"""Warehouse tables on Parquet: typed reads, appends, quarter-partitioned facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.calendar import quarter_start


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A typed table; a table never written reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # the path does not exist yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def table_append(df: DataFrame, path: str) -> None:
    """Append rows to a table, creating it on first write."""
    df.write.mode("append").parquet(path)


def add_missing_column(df: DataFrame, name: str, default, type_name: str) -> DataFrame:
    """Add a column holding ``default`` when the table lacks it; an existing column keeps its values."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(default).cast(type_name))


def quarter_partitioned_write(facts: DataFrame, path: str, date_col: str = "order_dt") -> None:
    """Write facts partitioned by the quarter holding ``date_col``, replacing only quarters present.

    With dynamic partition overwrite, a load that touches three quarters
    rewrites those three directories and leaves every other quarter alone.
    Rows are spread by quarter and date, so one busy quarter is written by
    many tasks, and sorted by date and key inside each file for range pruning.
    """
    (
        facts.withColumn("order_quarter", quarter_start(date_col))
        .repartition("order_quarter", date_col)
        .sortWithinPartitions(date_col, "order_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("order_quarter")
        .parquet(path)
    )
