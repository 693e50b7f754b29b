"""A manifest of a dataset: hash trees whose nodes are appended to a log in the order they are completed.

The rows of each group are the leaves of one tree, and the groups' roots the
leaves of a last one.  A node is the hash of up to ``FAN`` consecutive nodes
below it.  A builder takes an aligned block of leaves, whose nodes depend on no
other block, and appends each node once all below it are done (postorder).  The
blocks' top nodes are the leaves of the next builders, until one node is left.

Subtree sizes follow from the number of leaves alone, so a node's position in
its builder's part of the log has a closed form.  The siblings that prove a leaf
are read from those positions; no tree is searched or built again.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

#: Nodes that are hashed together.
FAN = 3
#: Levels of a builder's part of the log; it holds ``FAN ** LEVELS`` leaves.
LEVELS = 8
BLOCK = FAN**LEVELS

PROOF = T.ArrayType(T.StructType([T.StructField("place", T.IntegerType()), T.StructField("others", T.ArrayType(T.StringType()))]))
LOG = "tree string, block long, size long, leaves int, levels int, nodes array<string>, top string"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value in UTF-8 after its length and a colon, or ``-`` for null, so no two rows are written alike."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)), 256)


def position(leaves: int | np.ndarray, levels: int) -> int | np.ndarray:
    """Where in postorder the last of the first ``leaves`` leaves stands: after all leaves and full nodes before it."""
    before = leaves - 1
    return sum(before // FAN**level for level in range(levels + 1))


def append_nodes(digests: list[str], levels: int) -> list[str]:
    """The log of one aligned block: every leaf, and every node as soon as all below it are done."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]

    def done(level: int, digest: str) -> None:
        log.append(digest)
        waiting[level].append(digest)
        if len(waiting[level]) == FAN and level < levels:
            close(level)

    def close(level: int) -> None:
        below, waiting[level] = waiting[level], []
        done(level + 1, sha256("".join(below).encode()).hexdigest())

    for digest in digests:
        done(0, digest)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


def siblings(log: list[str], place: int, leaves: int, levels: int) -> list[dict]:
    """For each level above a leaf, its node's place among those hashed together and the others' digests."""
    steps = []
    for level in range(levels):
        first = place // FAN * FAN
        run = range(first, min(first + FAN, -(-leaves // FAN**level)))
        at = [position(min((node + 1) * FAN**level, leaves), levels) + level for node in run]
        steps.append({"place": place - first, "others": [log[one] for one, node in zip(at, run, strict=True) if node != place]})
        place //= FAN
    return steps


def numbered(rows: DataFrame, path: str) -> DataFrame:
    """Add ``place``, the number of rows of the same ``tree`` before each one by ``key``, and ``size``, that of all its rows.

    Rows are dealt by ranges of tree and key, written to ``path``, and counted
    within ranges, so a tree may hold any share of them.
    """
    rows.repartitionByRange("tree", "key", "digest").withColumn("range", F.spark_partition_id()).write.parquet(path)
    dealt = rows.sparkSession.read.parquet(path)
    tree = Window.partitionBy("tree")
    before = F.sum("count").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = dealt.groupBy("tree", "range").count().select("tree", "range", F.coalesce(before, F.lit(0)).alias("start"), F.sum("count").over(tree).alias("size"))
    number = F.row_number().over(Window.partitionBy("tree", "range").orderBy("key", "digest"))
    return dealt.join(starts, ["tree", "range"]).withColumn("place", F.col("start") + number - 1).drop("range", "start", "key")


def build_log(leaves: DataFrame) -> DataFrame:
    """Append the nodes above ``leaves`` (``tree``, ``place``, ``size``, ``digest``) to a log, one row per builder.

    ``nodes`` are in the order they were completed; the last one is the
    builder's ``top``.  A tree of one block is built up to one node, the blocks
    of a larger one up to ``LEVELS``.
    """

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        tree, place, size = (rows.column(name)[0].as_py() for name in ("tree", "place", "size"))
        levels = next((level for level in range(LEVELS) if FAN**level >= size), LEVELS)
        log = append_nodes(rows.column("digest").to_pylist(), levels)
        told = [tree, place // BLOCK, size, len(rows), levels, log, log[-1]]
        return pa.table([pa.array([value], type=field.type) for value, field in zip(told, schema, strict=True)], schema=schema)

    schema = to_arrow_schema(T.StructType.fromDDL(LOG))
    narrow = leaves.select("tree", "place", "size", "digest", F.floor(F.col("place") / BLOCK).alias("block"))
    return narrow.groupBy("tree", "block").applyInArrow(build, LOG)


def read_proofs(leaves: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``subroot`` and ``proof`` to every leaf: the steps up to its builder's top, then those ``above`` it."""
    names = leaves.columns
    schema = T.StructType([*leaves.schema.fields, T.StructField("subroot", T.StringType()), T.StructField("proof", PROOF)])

    def read(rows: pa.Table, parts: pa.Table) -> pa.Table:
        part = parts.to_pylist()[0]
        places = (place % BLOCK for place in rows.column("place").to_pylist())
        proofs = [siblings(part["nodes"], place, part["leaves"], part["levels"]) + part["above"] for place in places]
        rows = rows.select(names).append_column("subroot", pa.array([part["subroot"]] * len(rows), type=pa.string()))
        return rows.append_column("proof", pa.array(proofs, type=to_arrow_type(PROOF)))

    block = F.floor(F.col("place") / BLOCK).alias("block")
    return leaves.groupBy("tree", block).cogroup(log.groupBy("tree", "block")).applyInArrow(read, schema)


def _grow(leaves: DataFrame, path: str) -> tuple[int, DataFrame]:
    """Write the log of all trees over ``leaves`` below ``path``, pass by pass; how many passes it took, and each tree's root."""
    spark, done, roots = leaves.sparkSession, 0, None
    while True:
        leaves.write.parquet(f"{path}/{done}/leaves")
        build_log(spark.read.parquet(f"{path}/{done}/leaves")).write.parquet(f"{path}/{done}/log")
        log = spark.read.parquet(f"{path}/{done}/log")
        done += 1
        ended = log.where(F.col("size") <= BLOCK).select("tree", F.col("top").alias("digest"))
        roots = ended if roots is None else roots.union(ended)
        size = F.ceil(F.col("size") / BLOCK).alias("size")
        leaves = log.where(F.col("size") > BLOCK).select("tree", F.col("block").alias("place"), size, F.col("top").alias("digest"))
        if leaves.isEmpty():
            return done, roots


def _proofs(spark: SparkSession, path: str, passes: int, beyond: DataFrame) -> DataFrame:
    """Proofs of the first pass's leaves; ``beyond`` holds each tree's ``subroot`` and the steps ``above`` it."""
    above = None
    for number in reversed(range(passes)):
        log = spark.read.parquet(f"{path}/{number}/log")
        known = log.where(F.col("size") <= BLOCK).join(beyond, "tree")
        if above is not None:
            upper = above.select("tree", F.col("place").alias("block"), "subroot", F.col("proof").alias("above"))
            known = known.unionByName(log.where(F.col("size") > BLOCK).join(upper, ["tree", "block"]))
        above = read_proofs(spark.read.parquet(f"{path}/{number}/leaves"), known)
    return above


def write_manifest(df: DataFrame, path: str, digest: Column, group_column: str = "source", order_column: str = "doc_id") -> str | None:
    """Write the hash trees over all rows of ``df`` to ``path`` and return the root (None for an empty table).

    ``digest`` is the leaf of a row.  Leaves follow each other by
    ``order_column``, nulls first; rows that repeat its value are ordered by
    their digest, and equal rows are leaves of their own.  Groups follow each
    other by the bytes of ``group_column``, null first.  All columns of ``df``
    are kept beside the leaves, whatever their names, so pass only those that
    readers need.  Fails if ``path`` exists.  A manifest is complete once its
    ``summary`` is there, which is written last.
    """
    # A mark before each name keeps null apart from an empty name, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    rows = df.select(tree.alias("tree"), F.col(order_column).alias("key"), digest.alias("digest"), F.struct(*df.columns).alias("row"))
    groups, subroots = _grow(numbered(rows, f"{path}/rows"), f"{path}/groups")
    tops = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.struct("tree").alias("row"))
    passes, roots = _grow(numbered(tops, f"{path}/subroots"), f"{path}/dataset")
    root = roots.first()
    root = root["digest"] if root else None
    df.sparkSession.createDataFrame([(root, groups, passes)], "root string, groups int, passes int").coalesce(1).write.parquet(f"{path}/summary")
    return root


def manifest_proofs(spark: SparkSession, path: str) -> DataFrame:
    """Every row of a manifest with its proof: ``row``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``proof`` lists, from the leaf to the root, the place of the row's node
    among the nodes hashed together and the digests of the others.
    """
    summary = spark.read.parquet(f"{path}/summary").first()
    start = spark.createDataFrame([("", None, [])], T.StructType([T.StructField("tree", T.StringType()), T.StructField("subroot", T.StringType()), T.StructField("above", PROOF)]))
    tops = _proofs(spark, f"{path}/dataset", summary["passes"], start)
    beyond = tops.select("row.tree", F.col("digest").alias("subroot"), F.col("proof").alias("above"))
    rows = _proofs(spark, f"{path}/groups", summary["groups"], beyond)
    return rows.select("row", F.col("digest").alias("leaf"), "subroot", F.lit(summary["root"]).alias("root"), "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it differs from the manifest's if the row has changed."""

    def up(digest: Column, step: Column) -> Column:
        left, right = F.slice(step["others"], 1, step["place"]), F.slice(step["others"], step["place"] + 1, FAN)
        return F.sha2(F.concat(F.array_join(left, ""), digest, F.array_join(right, "")), 256)

    return F.aggregate(proof, leaf, up)


def siblings_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.flatten(F.transform(proof, lambda step: step["others"])), ""), 256)
