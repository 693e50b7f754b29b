"""Warehouse tables that are advanced load by load, in plain Parquet.

A load writes new folders only.  What a table consists of is told by the load's
record: for every part of every table, the folders that hold it.  The record is
one row, written last, so a load counts as a whole or not at all, readers see
the previous state until then, and a load that was stopped is run again from the
previous record.  Parts that a load does not touch keep their files.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.calendar import quarter_start
from ledgerline.operators.lookup import few_or_many, keys_in
from ledgerline.session import COMPRESSION, materialize
from ledgerline.sources.tables import read_or_empty

#: Ids that share a part of a table keyed by id; ids grow with time, so a load touches few parts.
ID_BLOCK = 1_000_000
#: Folders of one part before they are written anew as one.
MOST_FOLDERS = 40
#: Files that a task may write at a time; with more parts than that, it sorts the rest.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
MOST_OPEN_FILES = 50

RECORD = T.StructType().add("load", T.LongType()).add("record", T.StringType())
#: Tables whose parts follow from a column; any other table is one part.
BY_ID = {
    "src_local_sales": "order_src_id",
    "src_international_sales": "order_src_id",
    "clean_local_sales": "order_src_id",
    "clean_global_sales": "order_src_id",
    "ce_product_scd2": "product_id",
}
BY_QUARTER = ("ce_fact_sales", "dwh_fact_sales")


class TableStore:
    """The tables below ``root`` as the last complete load left them, and the writes of the next one."""

    def __init__(self, spark: SparkSession, root: str, id_block: int = ID_BLOCK):
        self.spark, self.root, self.id_block = spark, root.rstrip("/"), id_block
        self.load, self.tables, self.state = 0, {}, {}
        records = read_or_empty(spark, f"{self.root}/loads", RECORD)
        last = records.agg(F.max_by("record", "load").alias("record"), F.max("load").alias("load")).first()
        if last["load"] is not None:
            told = json.loads(last["record"])
            self.load, self.tables, self.state = last["load"], told["tables"], told["state"]

    def branch(self, root: str) -> TableStore:
        """A store of its own that starts from these tables; their files are shared, and neither changes them."""
        other = TableStore(self.spark, root, self.id_block)
        other.load, other.tables, other.state = self.load, copy.deepcopy(self.tables), dict(self.state)
        return other

    def frozen(self) -> TableStore:
        """These tables as they are now, whatever is written later."""
        other = copy.copy(self)
        other.tables = copy.deepcopy(self.tables)
        return other

    def commit(self, **state: Any) -> None:
        """Make everything written since the last record count, together with the new load state."""
        self.load, self.state = self.load + 1, self.state | state
        record = json.dumps({"tables": self.tables, "state": self.state})
        self.spark.createDataFrame([(self.load, record)], RECORD).coalesce(1).write.mode("append").parquet(f"{self.root}/loads")

    # -- reading ----------------------------------------------------------------
    def part_of(self, name: str) -> Column:
        """The part of a table that a row belongs to, as text."""
        if name in BY_QUARTER:
            return quarter_start("order_dt").cast("string")
        if name in BY_ID:
            return F.floor(F.col(BY_ID[name]) / self.id_block).cast("string")
        return F.lit("all")

    def parts(self, name: str) -> dict[str, list[str]]:
        """The folders of every part that holds rows."""
        return self.tables[name]["parts"] if name in self.tables else {}

    def read(self, name: str, parts: Sequence[str] | None = None) -> DataFrame:
        """A table, or only some parts of it; a table never written is an error."""
        if name not in self.tables:
            raise KeyError(f"no table {name} in {self.root}")
        schema = T.StructType.fromJson(self.tables[name]["schema"])
        folders = [folder for part, held in self.parts(name).items() if parts is None or part in parts for folder in held]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def parts_with(self, name: str, rows: DataFrame) -> list[str]:
        """The parts of a table that could hold these rows; few, as parts are large."""
        return [row["part"] for row in rows.select(self.part_of(name).alias("part")).distinct().collect()]

    # -- writing ----------------------------------------------------------------
    def _write(self, name: str, rows: DataFrame, laid_out: bool = False) -> dict[str, str]:
        """Write rows to a new folder; the folder of each part written.

        Rows that are ``laid_out`` come from files that hold few parts each, so
        every task writes its parts side by side, without a shuffle or a sort.
        """
        folder = f"{self.root}/tables/{name}/{uuid.uuid4().hex}"
        dealt = rows.withColumn("_part", self.part_of(name))
        before = self.spark.conf.get(OPEN_FILES)
        if laid_out:
            self.spark.conf.set(OPEN_FILES, MOST_OPEN_FILES)
        elif name in BY_QUARTER:
            # By date as well, so that many tasks write a busy quarter.
            dealt = dealt.repartition("_part", "order_dt").sortWithinPartitions("_part", "order_dt", "order_id")
        elif name in BY_ID:
            dealt = dealt.repartition("_part").sortWithinPartitions("_part", BY_ID[name])
        try:
            dealt.write.partitionBy("_part").parquet(folder, compression=COMPRESSION)
        finally:
            self.spark.conf.set(OPEN_FILES, before)
        files = self.spark.read.schema(rows.schema).parquet(folder).inputFiles()
        written = {file.rsplit("/", 2)[1] for file in files}
        table = self.tables.setdefault(name, {"parts": {}})
        table["schema"] = rows.schema.jsonValue()
        return {part.removeprefix("_part="): f"{folder}/{part}" for part in written}

    def append(self, name: str, rows: DataFrame, laid_out: bool = False) -> DataFrame:
        """Add rows; files that are there stay as they are.  Returns the rows as they were written."""
        written = self._write(name, rows, laid_out)
        for part, folder in written.items():
            self.parts(name).setdefault(part, []).append(folder)
        crowded = [part for part, folders in self.parts(name).items() if len(folders) > MOST_FOLDERS]
        if crowded:
            self.replace(name, self.read(name, crowded))
        return self.spark.read.schema(rows.schema).parquet(*written.values()) if written else self.spark.createDataFrame([], rows.schema)

    def append_absent(self, name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add the rows whose key the table lacks; they come from files that hold few parts each."""
        held = self.read(name, self.parts_with(name, rows))
        known, few = keys_in(held, rows, keys, materialize)
        return self.append(name, rows.join(known, list(keys), "left_anti").select(*held.columns), laid_out=few)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Put rows in place of all rows of their parts; a table of one part is replaced as a whole."""
        written = self._write(name, rows)
        if name not in BY_QUARTER and name not in BY_ID:
            self.parts(name).clear()
        self.parts(name).update({part: [folder] for part, folder in written.items()})

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str], is_new: Column, laid_out: bool = False) -> None:
        """Add new rows and put changed ones in place of those with the same key.

        Only parts that hold a changed row are rewritten.  Their other rows are
        copied from file to file; they are shuffled only if very many rows changed.
        """
        rows = rows.withColumn("_new", is_new)
        if self.parts(name):
            changed = rows.where("NOT _new")
            parts = self.parts_with(name, changed)
            if parts:
                replaced, few = few_or_many(materialize(changed.select(*keys)))
                kept = self.read(name, parts).join(replaced, list(keys), "left_anti").select(*rows.drop("_new").columns)
                for part in parts:
                    self.parts(name).pop(part, None)
                self.append(name, kept, laid_out=few)
        self.append(name, rows.drop("_new"), laid_out)
