"""Reading the raw shop datasets with declared schemas.

A data folder holds one table per dataset, named ``shop_users``,
``shop_categories``, ``shop_products``, ``shop_transactions``,
``shop_sessions``, ``session_puts``, ``order_rates`` and the app's feed
(``session_headers``, ``page_view_events``, ``cart_adds``).  Parquet is the default.  As JSON, a
dataset is one or more files named after it, with or without ``shop_``
(``users.json``, or numbered as ``sessions_0.json``, ``sessions_1.json``): ``json`` files hold
a record per line, ``json-array`` files one array each.  Any other format Spark
reads works like Parquet.  Columns the query does not use are
pruned at the scan, and filters reach the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketry.schemas import TABLE_SCHEMAS
from basketry.sources.json_arrays import read_json_arrays


def read_dataset(
    spark: SparkSession, root: str, table: str, fmt: str = "parquet"
) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    schema = TABLE_SCHEMAS[table]
    path = f"{root.rstrip('/')}/{table}"
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(f"{path}.parquet")
    if fmt in ("json", "json-array"):
        names = f"{{{table},{table.removeprefix('shop_')}}}{{,_[0-9]*}}.json"
        return read_json_records(spark, f"{root.rstrip('/')}/{names}", schema, multiline=fmt == "json-array")
    return spark.read.schema(schema).format(fmt).load(path)


def read_json_records(
    spark: SparkSession, paths: str | list[str], schema: StructType, multiline: bool = False
) -> DataFrame:
    """Read JSON records with a declared schema; damaged ones are an error.

    ``multiline=False`` reads JSON Lines, ``multiline=True`` files that each hold
    one JSON array, one row per element.  Both are split across tasks.  A glob
    such as ``sessions_*.json`` reads every chunk of a dataset.
    """
    if multiline:
        return read_json_arrays(spark, paths, schema)
    return spark.read.schema(schema).option("mode", "FAILFAST").json(paths)


@dataclass(frozen=True)
class ShopTables:
    """The raw datasets of one data folder, read lazily."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"

    def table(self, name: str) -> DataFrame:
        return read_dataset(self.spark, self.root, name, self.fmt)

    @property
    def users(self) -> DataFrame:
        return self.table("shop_users")

    @property
    def categories(self) -> DataFrame:
        return self.table("shop_categories")

    @property
    def products(self) -> DataFrame:
        return self.table("shop_products")

    @property
    def transactions(self) -> DataFrame:
        return self.table("shop_transactions")

    @property
    def sessions(self) -> DataFrame:
        return self.table("shop_sessions")

    @property
    def session_puts(self) -> DataFrame:
        return self.table("session_puts")

    # Rows of the feed that share their key are copies, so each counts once.

    @property
    def session_headers(self) -> DataFrame:
        return self.table("session_headers").distinct()

    @property
    def page_view_events(self) -> DataFrame:
        return self.table("page_view_events").distinct()

    @property
    def cart_adds(self) -> DataFrame:
        return self.table("cart_adds").select("session_id", "seq", "product_id", "quantity").distinct()

    @property
    def order_rates(self) -> DataFrame:
        return self.table("order_rates")
