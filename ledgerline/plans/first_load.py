"""First load of the core layer into empty tables, from the final clean tables.

These builders take clean sales as they stand and one clock value ``T``; they
are what a warehouse initialised from an existing clean layer runs once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.calendar import date_parts
from ledgerline.functions.keys import composite_key, fact_row_id, key_text
from ledgerline.operators.keys import surrogate_keys
from ledgerline.operators.lookup import first_on_key, lookup_key
from ledgerline.operators.scd import inferred_members
from ledgerline.schemas import NOT_AVAILABLE, OPEN_END, UNKNOWN, UNKNOWN_MEMBER_ID
from ledgerline.session import materialize


def conformed_sales(clean_local: DataFrame, clean_global: DataFrame) -> DataFrame:
    """Both clean tables in one shape; local places become ``('N/A', location)``."""
    loc = clean_local.select(
        "order_src_id",
        "order_dt",
        F.lit(NOT_AVAILABLE).alias("country"),
        F.col("location").alias("city"),
        "product_src_id",
        "product_category",
        "supplier_name",
        "supplier_country",
        "supplier_rating",
        "buyer_src_id",
        "branch_src_id",
        "sales_price",
        "revenue",
        "product_cost",
        "profit",
        F.lit(NOT_AVAILABLE).alias("shipping_type"),
        F.lit(0).cast("decimal(10,2)").alias("shipping_cost"),
        "source_entity",
    )
    glo = clean_global.select(*loc.columns)
    return loc.unionByName(glo)


def dim_supplier(sales: DataFrame, clock: Column) -> DataFrame:
    """One row per (name, country) with its greatest rating within 1.0-5.0."""
    valid = F.when(F.col("supplier_rating").between(1.0, 5.0), F.col("supplier_rating"))
    rows = sales.groupBy("supplier_name", "supplier_country").agg(F.max(valid).alias("supplier_rating"))
    keyed = surrogate_keys(rows, ["supplier_name", "supplier_country"], "supplier_id")
    return keyed.select(
        "supplier_id",
        composite_key("supplier_name", "supplier_country").alias("supplier_src_id"),
        "supplier_name",
        "supplier_country",
        "supplier_rating",
        clock.alias("last_updated"),
    )


def dim_geo(sales: DataFrame, clock: Column) -> DataFrame:
    places = sales.select("country", "city").distinct()
    return surrogate_keys(places, ["country", "city"], "geo_id").select(
        "geo_id", "country", "city", clock.alias("insert_dt")
    )


def dim_buyer(sales: DataFrame, clock: Column) -> DataFrame:
    buyers = sales.select(key_text("buyer_src_id").alias("buyer_src_id")).distinct()
    return surrogate_keys(buyers, ["buyer_src_id"], "buyer_id").select(
        "buyer_id",
        "buyer_src_id",
        F.lit(NOT_AVAILABLE).alias("buyer_name"),
        F.lit(NOT_AVAILABLE).alias("buyer_country"),
        clock.alias("insert_dt"),
    )


def dim_branch(sales: DataFrame, clock: Column) -> DataFrame:
    branches = sales.select(key_text("branch_src_id").alias("branch_src_id")).distinct()
    return surrogate_keys(branches, ["branch_src_id"], "branch_id").select(
        "branch_id",
        "branch_src_id",
        F.lit(UNKNOWN).alias("branch_name"),
        F.lit(UNKNOWN).alias("branch_region"),
        clock.alias("last_updated"),
        clock.alias("insert_dt"),
    )


def dim_time(sales: DataFrame, clock: Column) -> DataFrame:
    dates = sales.select("order_dt").distinct()
    parts = date_parts("order_dt")
    return surrogate_keys(dates, ["order_dt"], "time_id").select(
        "time_id",
        F.col("order_dt").alias("order_date"),
        *[v.alias(k) for k, v in parts.items()],
        clock.alias("insert_dt"),
    )


def latest_sale_per_product(sales: DataFrame) -> DataFrame:
    """Per product id (as text), the sale with the greatest (order_dt, order_src_id, source_entity)."""
    tracked = ["product_category", "supplier_name", "supplier_country"]
    # Date, order id and source in one number of the same order: each task then keeps a number for
    # the few attributes that a product was sold with, and need not sort its sales.
    order = F.col("order_src_id").cast("long") + F.lit(2**31)
    at = F.unix_date("order_dt") * F.lit(2**33) + order * 2 + (F.col("source_entity") == "LOCAL").cast("long")
    sold = sales.withColumn("product_src_id", key_text("product_src_id")).groupBy("product_src_id", *tracked)
    return (
        sold.agg(F.max(at).alias("_at"))
        .groupBy("product_src_id")
        .agg(F.max(F.struct("_at", *tracked)).alias("_b"))
        .select("product_src_id", "_b.product_category", "_b.supplier_name", "_b.supplier_country")
    )


def dim_product_scd2(sales: DataFrame, suppliers: DataFrame, clock: Column) -> tuple[DataFrame, DataFrame]:
    """First versions of every product, and the supplier dimension with inferred members added."""
    cand = latest_sale_per_product(sales)
    missing = inferred_members(
        suppliers,
        cand,
        ["supplier_name", "supplier_country"],
        {"supplier_rating": F.lit(None).cast("decimal(2,1)"), "last_updated": clock},
    )
    start = int(suppliers.agg(F.coalesce(F.max("supplier_id"), F.lit(0))).first()[0])
    added = surrogate_keys(missing, ["supplier_name", "supplier_country"], "supplier_id", start=start).withColumn(
        "supplier_src_id", composite_key("supplier_name", "supplier_country")
    )
    all_suppliers = suppliers.unionByName(added.select(*suppliers.columns))
    keyed = surrogate_keys(cand, ["product_src_id"], "product_id")
    keyed = lookup_key(
        keyed, all_suppliers, [("supplier_name", "supplier_name"), ("supplier_country", "supplier_country")], "supplier_id"
    )
    products = keyed.select(
        "product_id",
        "product_src_id",
        F.lit(UNKNOWN).alias("product_name"),
        "product_category",
        "supplier_id",
        "supplier_name",
        "supplier_country",
        F.to_date(clock).alias("start_dt"),
        F.lit(OPEN_END).cast("date").alias("end_dt"),
        F.lit("Y").alias("is_active"),
        clock.alias("last_updated"),
    )
    return products, all_suppliers


def source_turn() -> Column:
    """Of a local and an international sale with one order id and date, the local one becomes the fact."""
    return F.when(F.col("source_entity") == "LOCAL", 0).otherwise(1)


def fact_sales_core(
    sales: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    buyers: DataFrame,
    branches: DataFrame,
    places: DataFrame,
    dates: DataFrame,
    clock: Column,
) -> DataFrame:
    """One fact per (order id, order date), LOCAL first; six keys, -1 when a lookup misses."""
    f = first_on_key(sales, ["order_src_id", "order_dt"], source_turn(), materialize)
    f = f.withColumns(
        {
            "product_src_id": key_text("product_src_id"),
            "buyer_src_id": key_text("buyer_src_id"),
            "branch_src_id": key_text("branch_src_id"),
        }
    )
    miss = UNKNOWN_MEMBER_ID
    open_versions = products.where(F.col("is_active") == "Y")
    # Small dimensions first: keys replace the texts before a large dimension makes the facts move.
    f = lookup_key(f, places, [("country", "country"), ("city", "city")], "geo_id", fallback=miss)
    f = lookup_key(f, dates, [("order_dt", "order_date")], "time_id", fallback=miss)
    f = lookup_key(f, branches, [("branch_src_id", "branch_src_id")], "branch_id", fallback=miss)
    f = lookup_key(f, suppliers, [("supplier_name", "supplier_name"), ("supplier_country", "supplier_country")], "supplier_id", fallback=miss)
    f = lookup_key(f, open_versions, [("product_src_id", "product_src_id")], "product_id", fallback=miss)
    f = lookup_key(f, buyers, [("buyer_src_id", "buyer_src_id")], "buyer_id", fallback=miss)
    return f.select(
        fact_row_id("order_src_id", "order_dt").alias("transaction_id"),
        F.col("order_src_id").cast("bigint").alias("order_id"),
        "order_dt",
        "product_id",
        "supplier_id",
        "buyer_id",
        "branch_id",
        "geo_id",
        "time_id",
        "sales_price",
        "revenue",
        "product_cost",
        "profit",
        clock.alias("insert_dt"),
        F.lit("SRC").alias("source_system"),
        "source_entity",
        F.col("order_src_id").cast("string").alias("source_id"),
        "shipping_type",
        "shipping_cost",
    )
