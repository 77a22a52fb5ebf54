"""Reading the sales tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``):

* ``raw_extract``    -- physical lines of delivered ``;``-separated extract files;
* ``staged_sale``    -- typed, unconstrained staging rows (one customer + one purchase each);
* ``shopper``        -- customer dimension, one row per customer;
* ``shop_purchase``  -- purchase fact, one row per purchase;
* ``payment_method`` -- payment catalogue;
* ``sales_channel``  -- channel catalogue (code 0 is the physical store);
* ``erasure_request``-- requests to erase a customer and their purchases.

Reads are lazy; Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("raw_extract", "staged_sale", "shopper", "shop_purchase", "payment_method",
               "sales_channel", "erasure_request")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class Star:
    """The loaded star: customers, purchases and the two code catalogues."""

    shopper: DataFrame
    purchases: DataFrame
    payments: DataFrame
    channels: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Star":
        return cls(
            shopper=read_table(spark, folder, "shopper"),
            purchases=read_table(spark, folder, "shop_purchase"),
            payments=read_table(spark, folder, "payment_method"),
            channels=read_table(spark, folder, "sales_channel"),
        )
