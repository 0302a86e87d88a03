"""Sales enrichment: price, convert to US dollars and add vendor details.

All lookups are exact, case-sensitive inner joins with bag semantics: a
lookup key with two rows doubles the sale, and a sale with no match drops
(``lost_lookups`` lists those). The rate table holds one row per currency
symbol and is broadcast; product and vendor masters grow with the business,
so their join strategy is left to Spark's size estimates and AQE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of the daily sales report, in report order.
REPORT_COLUMNS = ["Sale_ID", "Product_ID", "Product_Name", "Vendor_ID", "Vendor_Name",
                  "Vendor_Add_City", "Vendor_Add_State", "Vendor_Add_Country", "Quantity_Sold",
                  "Sale_Amount_Currency", "Sale_Currency", "Sale_Amount_USD", "Sale_Date"]
PRODUCTS_DDL = ("Product_ID STRING, Product_Name STRING, Product_Price DOUBLE, "
                "Product_Price_Currency STRING, Product_updated_date TIMESTAMP")
RATES_DDL = ("Currency_Type STRING, Currency_Symbol STRING, Exchange_Value DOUBLE, "
             "Exchange_Date TIMESTAMP")
VENDORS_DDL = ("Vendor_ID STRING, Vendor_Name STRING, Vendor_Add_Street STRING, "
               "Vendor_Add_City STRING, Vendor_Add_State STRING, Vendor_Add_Country STRING, "
               "Vendor_Add_Zip INT, Vendor_Updated_Date TIMESTAMP")


def join_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Adds product name and price; sales of unknown products drop."""
    return sales.join(products.select("Product_ID", "Product_Name", "Product_Price"),
                      "Product_ID", "inner")


def recompute_amount(df: DataFrame) -> DataFrame:
    """``Sale_Amount_Currency = Quantity_Sold * Product_Price`` on every row."""
    return df.withColumn("Sale_Amount_Currency", F.col("Quantity_Sold") * F.col("Product_Price"))


def fill_missing_amount(df: DataFrame) -> DataFrame:
    """Keeps the sale's own amount; computes it only where it is NULL."""
    return df.withColumn("Sale_Amount_Currency",
                         F.coalesce(F.col("Sale_Amount"),
                                    F.col("Quantity_Sold") * F.col("Product_Price")))


def join_rates(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Adds the USD rate on ``Sale_Currency = Currency_Symbol``, no date condition."""
    r = rates.select(F.col("Currency_Symbol"), F.col("Exchange_Value"))
    return sales.join(r, sales["Sale_Currency"] == r["Currency_Symbol"],
                      "inner").drop("Currency_Symbol")


def convert_to_usd(df: DataFrame) -> DataFrame:
    """``Sale_Amount_USD`` = amount / rate (local units per dollar), unrounded.

    A zero or NULL rate gives NULL rather than an error or infinity.
    """
    return df.withColumn("Sale_Amount_USD",
                         F.try_divide(F.col("Sale_Amount_Currency"), F.col("Exchange_Value")))


def join_vendors(sales: DataFrame, vendors: DataFrame) -> DataFrame:
    """Adds vendor name, city, state and country; unknown vendors drop."""
    v = vendors.select("Vendor_ID", "Vendor_Name", "Vendor_Add_City", "Vendor_Add_State",
                       "Vendor_Add_Country")
    return sales.join(v, "Vendor_ID", "inner")


def project_report(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The report columns, in report order (``extra`` columns first)."""
    return df.select(*extra, *REPORT_COLUMNS)


def enrich_sales(valid: DataFrame, products: DataFrame, rates: DataFrame, vendors: DataFrame,
                 amount_mode: str = "recompute", extra: tuple[str, ...] = ()) -> DataFrame:
    """Report-ready sales: price, amount, USD and vendor details.

    ``amount_mode='recompute'`` always derives the amount from quantity and
    price; ``'fill'`` keeps the sale's own amount and derives it only when
    missing. ``extra`` columns of ``valid`` (such as ``Batch_Date``) are kept.
    """
    if amount_mode not in ("recompute", "fill"):
        raise ValueError(f"amount_mode must be 'recompute' or 'fill', not {amount_mode!r}")
    priced = join_products(valid, products)
    amounted = recompute_amount(priced) if amount_mode == "recompute" else fill_missing_amount(priced)
    converted = convert_to_usd(join_rates(amounted, rates))
    return project_report(join_vendors(converted, vendors), extra)


def lost_lookups(valid: DataFrame, products: DataFrame, rates: DataFrame,
                 vendors: DataFrame) -> DataFrame:
    """Valid rows that the report drops, with the first lookup that misses.

    Each lookup is reduced to its distinct keys before the join, so a
    repeated master row cannot multiply the valid rows here.
    """
    p = products.select(F.col("Product_ID").alias("_p")).distinct()
    r = rates.select(F.col("Currency_Symbol").alias("_r")).distinct()
    v = vendors.select(F.col("Vendor_ID").alias("_v")).distinct()
    flagged = (valid.join(p, valid["Product_ID"] == p["_p"], "left")
               .join(r, F.col("Sale_Currency") == r["_r"], "left")
               .join(v, F.col("Vendor_ID") == v["_v"], "left"))
    missing = (F.when(F.col("_p").isNull(), "product")
               .when(F.col("_r").isNull(), "currency")
               .when(F.col("_v").isNull(), "vendor"))
    return flagged.withColumn("missing_lookup", missing).filter(F.col("missing_lookup").isNotNull())
