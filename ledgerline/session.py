"""Spark session helpers: checkpoint folder and materialisation of shared results."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


#: Written tables are read few times, so that size counts more than the time to unpack them.
COMPRESSION = "zstd"


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder the session names (``spark.checkpoint.dir``).

    On a cluster this must be shared storage and is set by the cluster's
    configuration.  Only when nothing is set (a local session, as in tests) is
    a fresh private temporary folder created and used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    path = configured or tempfile.mkdtemp(prefix="ledgerline-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Used for intermediate results that several later steps read.  The written
    table cuts the lineage (a lost executor re-reads it instead of recomputing
    from the feeds), is computed by a single job, and later reads get column
    pruning, filter pushdown and exact size statistics for join planning.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
    return spark.read.parquet(path)


def local_session(cores: int = 8, app: str = "ledgerline") -> SparkSession:
    """A local session sized for development and tests."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
