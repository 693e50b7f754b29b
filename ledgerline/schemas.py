"""Declared layouts of the two sales feeds and of the warehouse layers.

Columns bind by name; every schema here is declared, never inferred.  Money is
``decimal(10,2)``, supplier ratings ``decimal(2,1)``, load times
``timestamp_ntz``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
RATING = T.DecimalType(2, 1)
MONEY_SUM = T.DecimalType(20, 2)

# Sentinels that are part of the data model.
NEVER_LOADED = "1900-01-01"  # watermark of a table never loaded
OPEN_END = "9999-12-31"  # end_dt of the open version of a type 2 row
NOT_AVAILABLE = "N/A"  # text filled in for a missing attribute
UNKNOWN = "UNKNOWN"  # placeholder name of an inferred member
UNKNOWN_MEMBER_ID = -1  # surrogate key a fact gets when a lookup misses

MEASURES = ["sales_price", "revenue", "product_cost", "profit"]
UPDATED_ON_MATCH = ["revenue", "product_cost", "profit", "order_dt"]
SHIPPING = ["shipping_type", "shipping_cost"]


@dataclass(frozen=True)
class FeedSpec:
    """One of the two order feeds and the tables it loads."""

    entity: str  # source_entity tag: LOCAL or GLOBAL
    place: tuple[str, str]  # the two geography columns as staged
    feed_place: tuple[str, str]  # the same columns as the feed names them
    shipping: bool  # whether staged rows carry shipping columns
    staged_table: str
    clean_table: str
    stage_state_name: str
    clean_state_name: str

    @property
    def feed_columns(self) -> list[str]:
        """The business columns of a feed row, in file order, as staged."""
        cols = [
            "order_src_id",
            "order_dt",
            self.place[0],
            self.place[1],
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
        ]
        return cols + (SHIPPING if self.shipping else [])

    @property
    def text_columns(self) -> list[str]:
        return [self.place[0], self.place[1], "product_category", "supplier_name", "supplier_country"]


LOCAL = FeedSpec(
    entity="LOCAL",
    place=("location", "state"),
    feed_place=("location", "state"),
    shipping=False,
    staged_table="src_local_sales",
    clean_table="clean_local_sales",
    stage_state_name="sa_local.src_local_sales",
    clean_state_name="BL_CL.CLEAN_LOCAL_SALES",
)

GLOBAL = FeedSpec(
    entity="GLOBAL",
    place=("country", "city"),
    feed_place=("country", "region"),
    shipping=True,
    staged_table="src_international_sales",
    clean_table="clean_global_sales",
    stage_state_name="sa_global.src_international_sales",
    clean_state_name="BL_CL.CLEAN_GLOBAL_SALES",
)

FEEDS = (LOCAL, GLOBAL)

# Typed columns of the local and the international CSV layouts, by position.
LOCAL_CSV_FIELDS = [
    ("order_src_id", "int"),
    ("order_dt", "date"),
    ("location", "string"),
    ("state", "string"),
    ("product_src_id", "int"),
    ("product_category", "string"),
    ("supplier_name", "string"),
    ("supplier_country", "string"),
    ("supplier_rating", "decimal(2,1)"),
    ("buyer_src_id", "int"),
    ("branch_src_id", "int"),
    ("sales_price", "decimal(10,2)"),
    ("revenue", "decimal(10,2)"),
    ("product_cost", "decimal(10,2)"),
    ("profit", "decimal(10,2)"),
]
INTL_CSV_FIELDS = [
    ("order_src_id", "int"),
    ("order_dt", "date"),
    ("country", "string"),
    ("city", "string"),
] + LOCAL_CSV_FIELDS[4:]
INTL_SHIPPING_FIELDS = [("shipping_type", "string"), ("shipping_cost", "decimal(10,2)")]

# Column order of the core and mart fact tables (after the identity column).
FACT_COLUMNS = [
    "order_id",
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
    "insert_dt",
    "source_system",
    "source_entity",
    "source_id",
    "shipping_type",
    "shipping_cost",
]

# Character limits the core layer declares for its dimension columns.
LENGTH_LIMITS = {
    "ce_geo": {"country": 50, "city": 50},
    "ce_supplier": {"supplier_src_id": 50, "supplier_name": 255, "supplier_country": 50},
    "ce_buyer": {"buyer_src_id": 50},
    "ce_branch": {"branch_src_id": 50},
    "ce_product_scd2": {"product_src_id": 50, "product_category": 50},
}
