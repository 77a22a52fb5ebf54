"""The star model: the joined sales rows and the paths the analysis questions take.

The sales set is every purchase whose customer, payment method and channel exist.
Purchases are by far the largest table and one customer (the shared walk-in account)
can carry a large share of them, so:

* payment and channel existence is checked by semi joins with the small catalogues, which
  Spark broadcasts by the size of their files, so purchases are not shuffled;
* questions that aggregate first reduce purchases map-side to one row per customer and
  grouping key (:func:`customer_rollup`) and only then join the customer dimension, whose
  key is unique, so the hot customer collapses to a handful of rows before any shuffle;
* only questions that must return one row per purchase build the full view
  (:func:`sales_view`); purchases are read once and joined by a shuffle, in which adaptive
  execution deals a hot customer's purchases out to several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions import labels as L
from salescope.operators.joins import keep_known
from salescope.sources.tables import Star

#: Column of a pre-aggregated purchase table holding how many purchases each row stands for.
ROWS_COL = "_rows"

SALES_VIEW_COLUMNS = (
    "customer_id", "age", "gender", "gender_name", "total_spend", "purchase_count",
    "newsletter", "newsletter_name", "voucher", "voucher_name", "purchase_id", "purchase_date",
    "month", "month_name", "year_month", "amount", "session_seconds", "payment_id",
    "payment_name", "is_cash", "channel_id", "channel_name", "is_online",
)


def catalogued_purchases(star: Star) -> DataFrame:
    """Purchases whose payment method and channel exist in the catalogues."""
    return keep_known(keep_known(star.purchases, star.payments, "payment_id"), star.channels, "channel_id")


def customer_rollup(star: Star, keys: dict[str, Column], customer_columns=(),
                    amount: bool = True) -> DataFrame:
    """Sales-set purchases reduced to one row per ``(customer_id, *keys)``.

    Columns: ``customer_id``, the ``keys``, ``purchases`` (row count), ``amount`` (exact
    sum) and the requested ``customer_columns`` of the customer dimension.  Customers
    missing from the dimension drop, as in the sales view.
    """
    weighted = ROWS_COL in star.purchases.columns
    weight = F.col(ROWS_COL) if weighted else F.lit(1).cast("long")
    rows = catalogued_purchases(star).select("customer_id", "amount", weight.alias(ROWS_COL),
                                            *[c.alias(k) for k, c in keys.items()])
    aggs = [F.sum(ROWS_COL).alias("purchases")]
    if amount:
        aggs.append(F.sum("amount").alias("amount"))
    reduced = rows.groupBy("customer_id", *keys.keys()).agg(*aggs)
    # An inner join on the customer key, as in the sales view.  (A semi join would be
    # pushed below the aggregate by the optimizer and shuffle every purchase row.)
    return reduced.join(star.shopper.select("customer_id", *customer_columns), "customer_id")


def sales_cube(star: Star) -> DataFrame:
    """Sales-set purchases reduced to one row per customer, month, payment and channel.

    ``purchase_date`` is the first day of the month, ``_rows`` counts the purchases
    behind each row and ``amount`` is their exact sum.  A :class:`Star` whose purchases
    are this cube answers every monthly, payment, channel and customer aggregate like the
    full table does, while reading a fraction of the rows: build it once, write it, and
    run many questions over it.
    """
    month_start = F.trunc("purchase_date", "month").alias("purchase_date")
    reduced = (catalogued_purchases(star)
               .groupBy("customer_id", month_start, "payment_id", "channel_id")
               .agg(F.count(F.lit(1)).alias(ROWS_COL), F.sum("amount").alias("amount")))
    return reduced.join(star.shopper.select("customer_id"), "customer_id")


def sales_view(star: Star) -> DataFrame:
    """One wide row per sales-set purchase with labels and calendar columns."""
    rows = (star.purchases.join(star.payments, "payment_id").join(star.channels, "channel_id")
            .join(star.shopper, "customer_id"))
    return with_labels(with_calendar(rows)).select(*SALES_VIEW_COLUMNS)


def with_calendar(df: DataFrame, date_col: str = "purchase_date") -> DataFrame:
    """Add ``month`` (1-12), ``month_name`` and ``year_month`` (YYYY-MM)."""
    month = L.month_number(date_col)
    return df.withColumns({
        "month": month,
        "month_name": L.month_name(month),
        "year_month": L.year_month(date_col),
    })


def with_labels(df: DataFrame) -> DataFrame:
    """Add ``gender_name``, ``newsletter_name`` and ``voucher_name``."""
    return df.withColumns({
        "gender_name": L.gender_name("gender"),
        "newsletter_name": L.flag_name("newsletter"),
        "voucher_name": L.flag_name("voucher"),
    })
