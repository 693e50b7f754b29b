"""Writes to a stored table leave the rows that they do not concern where they are."""

import pytest

from ledgerline.operators import lookup
from ledgerline.sources.store import TableStore

TABLE = "src_local_sales"


def _rows(spark, values):
    return spark.createDataFrame(list(values.items()), "order_src_id int, city string")


@pytest.fixture
def written(monkeypatch):
    """Of every write: whether the rows stayed in the order of their files, and their number."""
    seen, write = [], TableStore._write

    def told(self, name, rows, laid_out=False):
        seen.append((laid_out, rows.count()))
        return write(self, name, rows, laid_out)

    monkeypatch.setattr(TableStore, "_write", told)
    return seen


@pytest.mark.parametrize("few", [True, False])
def test_changed_rows_replace_their_old_ones_only(spark, tmp_path, monkeypatch, written, few):
    monkeypatch.setattr(lookup, "FEW_KEYS", 100 if few else 0)
    store = TableStore(spark, str(tmp_path), id_block=10)
    old = dict.fromkeys(range(35), "old")
    store.append(TABLE, _rows(spark, old))
    untouched = store.parts(TABLE)["3"][:]
    # One row of a block, all rows of another, and a new one.
    new = {3: "new", **dict.fromkeys(range(10, 20), "new"), 40: "new"}
    rows = _rows(spark, new)
    store.upsert(TABLE, rows, ["order_src_id"], rows["order_src_id"] == 40)
    assert sorted(map(tuple, store.read(TABLE).collect())) == sorted((old | new).items())
    assert written == [(False, 35), (few, 9), (False, 12)]
    assert store.parts(TABLE)["3"] == untouched


@pytest.mark.parametrize("few", [True, False])
def test_only_absent_rows_are_added(spark, tmp_path, monkeypatch, written, few):
    monkeypatch.setattr(lookup, "FEW_KEYS", 100 if few else 0)
    store = TableStore(spark, str(tmp_path), id_block=10)
    store.append(TABLE, _rows(spark, {1: "old", 12: "old"}))
    added = store.append_absent(TABLE, _rows(spark, {1: "new", 2: "new", 30: "new"}), ["order_src_id"])
    assert sorted(map(tuple, added.collect())) == [(2, "new"), (30, "new")]
    assert sorted(map(tuple, store.read(TABLE).collect())) == [(1, "old"), (2, "new"), (12, "old"), (30, "new")]
    assert written == [(False, 2), (few, 2)]
