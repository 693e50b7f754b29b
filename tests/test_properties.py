"""Properties: merges agree with a plain model, and results do not depend on partitioning."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.operators.merge import ACTION, upsert_columns
from ledgerline.plans.warehouse import Warehouse

rows = st.dictionaries(
    st.integers(min_value=0, max_value=12),
    st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(0, 5).map(lambda v: Decimal(v).quantize(Decimal("0.01"))))),
    max_size=8,
)


@settings(max_examples=15, deadline=None)
@given(target=rows, source=rows)
def test_upsert_matches_a_dictionary_model(spark, target, source):
    schema = "k int, name string, rev decimal(10,2)"
    t = spark.createDataFrame([(k, *v) for k, v in target.items()], schema)
    s = spark.createDataFrame([(k, *v) for k, v in source.items()], schema)
    got = {r["k"]: (r["name"], r["rev"], r[ACTION]) for r in upsert_columns(t, s, ["k"], ["rev"]).collect()}
    expect = {}
    for k, (name, rev) in target.items():
        expect[k] = (name, source[k][1], "update") if k in source else (name, rev, "keep")
    for k, (name, rev) in source.items():
        if k not in target:
            expect[k] = (name, rev, "insert")
    assert got == expect


def test_warehouse_does_not_depend_on_partition_count(spark, small_dir):
    def snapshot(partitions: int):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        try:
            wh = Warehouse.from_folder(spark, small_dir)
            facts = sorted(tuple(r) for r in wh.core_fact().collect())
            products = sorted(tuple(r) for r in wh.ce_product.collect())
            suppliers = sorted(tuple(r) for r in wh.ce_supplier.collect())
            return facts, products, suppliers
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    assert snapshot(3) == snapshot(11)
