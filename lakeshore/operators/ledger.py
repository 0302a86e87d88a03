"""One row per sale, priced with the lookup rows that held on its day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The order in which rows of the same sale are compared; NULL is the lowest value.
SALE_COLUMNS = ("Product_ID", "Quantity_Sold", "Vendor_ID", "Sale_Date", "Sale_Amount", "Sale_Currency")
#: Per lookup: its key, the sale's column for it, and the date from which a row holds.
LOOKUPS = (("Product_ID", "Product_ID", "Product_updated_date"), ("Currency_Symbol", "Sale_Currency", "Exchange_Date"),
           ("Vendor_ID", "Vendor_ID", "Vendor_Updated_Date"))


def latest_sales(sales: DataFrame) -> DataFrame:
    """The row of each Sale_ID with the latest Batch_Date; on ties the one with the greatest values."""
    others = [c for c in sales.columns if c != "Sale_ID"]
    newest = F.max_by(F.struct(*others), F.struct("Batch_Date", *SALE_COLUMNS))
    return sales.groupBy("Sale_ID").agg(newest.alias("newest")).select("Sale_ID", "newest.*")


def join_as_of(sales: DataFrame, lookup: DataFrame, key: str, sale_key: str, date: str) -> DataFrame:
    """Adds ``<key>_row``: the lookup row with the latest ``date`` up to the end of Batch_Date, or NULL.

    Of rows with equal key and date, the one with the greatest values counts. Each
    row holds until the next one of its key, so a sale meets at most one.
    """
    rows = lookup.groupBy(F.col(key).alias("_key"), F.col(date).alias("_from")).agg(F.max(F.struct(*lookup.columns)).alias(f"{key}_row"))
    # A key has one row per change of its master data.
    rows = rows.withColumn("_until", F.lead("_from").over(Window.partitionBy("_key").orderBy("_from")))
    end = F.date_add("Batch_Date", 1).cast("timestamp")
    holds = (F.col(sale_key) == F.col("_key")) & (F.col("_from") < end) & (F.col("_until").isNull() | (F.col("_until") >= end))
    return sales.join(rows, holds, "left").drop("_key", "_from", "_until")


def priced_sales(sales: DataFrame, products: DataFrame, rates: DataFrame, vendors: DataFrame) -> DataFrame:
    """``sales`` with product, vendor and amounts; ``complete`` is false where a lookup has no row for the day."""
    for lookup, (key, sale_key, date) in zip((products, rates, vendors), LOOKUPS):
        sales = join_as_of(sales, lookup, key, sale_key, date)
    amount = F.col("Quantity_Sold") * F.col("Product_ID_row.Product_Price")
    return sales.select(
        "Sale_ID", "Batch_Date", *SALE_COLUMNS, F.col("Product_ID_row.Product_Name"), F.col("Vendor_ID_row.Vendor_Name"),
        F.col("Vendor_ID_row.Vendor_Add_Country"), amount.alias("Sale_Amount_Currency"),
        F.try_divide(amount, F.col("Currency_Symbol_row.Exchange_Value")).alias("Sale_Amount_USD"),
        (F.col("Product_ID_row").isNotNull() & F.col("Currency_Symbol_row").isNotNull() & F.col("Vendor_ID_row").isNotNull())
        .alias("complete"))
