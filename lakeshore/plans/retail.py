"""Retail jobs and reports over the daily sales dumps.

Every function here takes a session and the folder holding the input
tables (``sales_landing``, ``products``, ``usd_rates``,
``vendor_directory``) and returns a lazy DataFrame. The whole history of
dumps is replayed through hold-and-release in one distributed pass
(``lakeshore.operators.hold.replay_holds``); the report queries build on
that replay.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators import hold as H
from lakeshore.operators import ledger as L
from lakeshore.operators import retail as R
from lakeshore.session import checkpoint_root, shared_work_dir
from lakeshore.sources import delimited
from lakeshore.sources.buckets import numbered_folders, read_buckets, touched_buckets, write_buckets
from lakeshore.sources.tables import read_table

# The day whose dump is taken to land last, after all others have run.
LATE_DAY = dt.date(2026, 2, 15)


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing lines with their batch day."""
    return H.with_batch_date(read_table(spark, tables_dir, "sales_landing"))


def replay(spark: SparkSession, tables_dir: str, null_aware: bool = False) -> DataFrame:
    return H.replay_holds(landing_lines(spark, tables_dir), null_aware=null_aware)


def valid_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batch day's valid sales after replaying every dump in date order."""
    return H.valid_by_day(replay(spark, tables_dir))


def late_dump_restatement(spark: SparkSession, tables_dir: str, late_day: dt.date = LATE_DAY) -> DataFrame:
    """Valid sales to add to or withdraw from what was published, once the dump
    of ``late_day`` has landed after all other days."""
    return H.late_dump_restatement(landing_lines(spark, tables_dir), late_day)


def hold_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales still held after the last dump, with reason and the day written."""
    return H.hold_backlog(replay(spark, tables_dir))


def hold_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each day's written hold, per hold reason."""
    lines = landing_lines(spark, tables_dir)
    return H.hold_size_by_day(H.replay_holds(lines), lines.select("Batch_Date"))


def hold_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hold left after the last dump, by reason and age.

    Age is the number of days from the day a row was written to the last
    batch day; buckets '0-1', '2-7', '8-30', '31-60', 'over 60'. Output:
    Hold_Reason, age_bucket, held_rows (repeats counted) and distinct_sales
    (distinct non-NULL ids).
    """
    lines = landing_lines(spark, tables_dir)
    last_day = lines.agg(F.max("Batch_Date")).first()[0]
    backlog = H.hold_backlog(H.replay_holds(lines))
    age = F.datediff(F.lit(last_day), F.col("Held_Date"))
    bucket = (F.when(age <= 1, "0-1").when(age <= 7, "2-7").when(age <= 30, "8-30")
              .when(age <= 60, "31-60").otherwise("over 60"))
    return (backlog.withColumn("age_bucket", bucket).groupBy("Hold_Reason", "age_bucket")
            .agg(F.count(F.lit(1)).alias("held_rows"), F.countDistinct("Sale_ID").alias("distinct_sales")))


def hold_null_aware(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final hold under the NOT IN carry-forward rule.

    One NULL sale id in a day's file drops every carried row that day; held
    rows without an id are never carried.
    """
    return H.hold_backlog(replay(spark, tables_dir, null_aware=True)).drop("Held_Date")


def release_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each released sale and release day: first arrival and days waited."""
    lines = landing_lines(spark, tables_dir)
    return H.release_lag(H.replay_holds(lines), lines)


def resent_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale ids emitted as valid on two or more distinct days."""
    valid = valid_by_day(spark, tables_dir).filter(F.col("Sale_ID").isNotNull())
    per_day = valid.select("Sale_ID", "Batch_Date").distinct()
    return (per_day.groupBy("Sale_ID")
            .agg(F.count(F.lit(1)).cast("int").alias("valid_days"),
                 F.min("Batch_Date").alias("first_valid_on"),
                 F.max("Batch_Date").alias("last_valid_on"))
            .filter(F.col("valid_days") >= 2))


def _lookups(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "products"), read_table(spark, tables_dir, "usd_rates"),
            read_table(spark, tables_dir, "vendor_directory"))


def daily_report(spark: SparkSession, tables_dir: str, amount_mode: str = "recompute") -> DataFrame:
    """The enriched daily report of every batch day, with ``Batch_Date``."""
    products, rates, vendors = _lookups(spark, tables_dir)
    valid = valid_by_day(spark, tables_dir)
    return R.enrich_sales(valid, products, rates, vendors, amount_mode, extra=("Batch_Date",))


def daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refine each day against the previous hold, then price, convert and add vendors."""
    return daily_report(spark, tables_dir, "recompute")


def enrich_fill_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report keeping each sale's own amount, computing only missing ones."""
    return daily_report(spark, tables_dir, "fill")


LEDGER_COLUMNS = ["Sale_ID", "Batch_Date", "Product_ID", "Product_Name", "Vendor_ID", "Vendor_Name", "Vendor_Add_Country",
                  "Quantity_Sold", "Sale_Currency", "Sale_Amount_Currency", "Sale_Amount_USD", "Sale_Date"]


def update_sales_ledger(valid: DataFrame, products: DataFrame, rates: DataFrame, vendors: DataFrame, root: str) -> DataFrame:
    """Merges valid sales of one or more days into the ledger at ``root``; returns the ledger.

    A sale's row is replaced by a later day's. Days may come together, in any
    order, and again, with the same result. A sale whose product, currency or
    vendor has no row for its day is stored but isn't in the ledger returned. Only
    buckets with sales of these days are written. Sales without an id are
    listed in ``<root>/without_id``, by day.
    """
    spark = valid.sparkSession
    checkpoint_root(spark)
    valid = valid.checkpoint()
    (valid.where("Sale_ID is null").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("Batch_Date").parquet(os.path.join(root, "without_id")))
    incoming = L.priced_sales(L.latest_sales(valid.where("Sale_ID is not null")), products, rates, vendors)
    sales, keys = os.path.join(root, "sales"), ("Sale_ID",)
    touched = touched_buckets(valid.where("Sale_ID is not null"), keys)
    if touched:
        stored = read_buckets(spark, sales, incoming.schema, touched)
        write_buckets(L.latest_sales(stored.unionByName(incoming)), sales,
                      max(numbered_folders(spark, sales, "version"), default=-1) + 1, keys)
    return read_buckets(spark, sales, incoming.schema).where("complete").select(LEDGER_COLUMNS)


def sales_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after all days' valid sales, kept in a fresh folder."""
    lookups = [read_table(spark, tables_dir, name) for name in ("products", "usd_rates", "vendor_directory")]
    return update_sales_ledger(valid_by_day(spark, tables_dir), *lookups, shared_work_dir(spark))


def lost_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sales the report drops for an unknown product, currency or vendor."""
    products, rates, vendors = _lookups(spark, tables_dir)
    return (R.lost_lookups(valid_by_day(spark, tables_dir), products, rates, vendors)
            .select("Batch_Date", "Sale_ID", "Product_ID", "Vendor_ID", "Sale_Currency",
                    "missing_lookup"))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines repeated exactly within one dump, with their copy count.

    Grouping treats NULL as equal to NULL, as ``GROUP BY`` does; partial
    aggregation keeps the shuffle to one row per distinct line and task.
    """
    lines = read_table(spark, tables_dir, "sales_landing")
    cols = ["Source_File", *H.SALE_COLUMNS]
    return (lines.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def rate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency symbols whose rate rows would multiply or null out converted sales."""
    rates = read_table(spark, tables_dir, "usd_rates")
    lines = read_table(spark, tables_dir, "sales_landing")
    per_symbol = (rates.groupBy("Currency_Symbol")
                  .agg(F.count(F.lit(1)).alias("rate_rows"),
                       F.count(F.when(F.col("Exchange_Value").isNull() |
                                      (F.col("Exchange_Value") == 0), 1)).alias("unusable_rows"))
                  .filter((F.col("rate_rows") > 1) | (F.col("unusable_rows") > 0)))
    # Count landing lines per currency first: the aggregate is one row per currency.
    per_currency = lines.groupBy("Sale_Currency").agg(F.count(F.lit(1)).alias("landing_lines"))
    return (per_symbol.join(per_currency, per_symbol["Currency_Symbol"] == per_currency["Sale_Currency"],
                            "left")
            .select("Currency_Symbol", "rate_rows", "unusable_rows",
                    F.coalesce(F.col("landing_lines"), F.lit(0)).alias("landing_lines")))


def usd_by_vendor_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily units and US dollars per vendor from the report."""
    report = daily_run(spark, tables_dir)
    return (report.groupBy("Batch_Date", "Vendor_ID")
            .agg(F.count(F.lit(1)).alias("report_rows"),
                 F.sum("Quantity_Sold").cast("bigint").alias("units"),
                 F.sum("Sale_Amount_USD").alias("usd_total"),
                 F.count(F.when(F.col("Sale_Amount_USD").isNull(), 1)).alias("null_usd_rows")))


def usd_by_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly US-dollar sales per vendor country (NULL country its own group)."""
    report = daily_run(spark, tables_dir)
    return (report.withColumn("month", F.trunc("Batch_Date", "month"))
            .groupBy("month", "Vendor_Add_Country")
            .agg(F.count(F.lit(1)).alias("report_rows"), F.sum("Sale_Amount_USD").alias("usd_total")))


def top_products_usd(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest US-dollar sales in each month.

    Totals are aggregated first (one row per month and product), so the
    ranking window only sees the aggregate; Spark pushes the rank limit
    below the window sort.
    """
    report = daily_run(spark, tables_dir)
    totals = (report.withColumn("month", F.trunc("Batch_Date", "month"))
              .groupBy("month", "Product_ID").agg(F.sum("Sale_Amount_USD").alias("usd_total"))
              .filter(F.col("usd_total").isNotNull()))
    w = Window.partitionBy("month").orderBy(F.desc("usd_total"), F.asc("Product_ID"))
    return (totals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int"), "Product_ID", "usd_total"))


def vendor_running_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vendor's daily US dollars and running total since its first day."""
    report = daily_run(spark, tables_dir)
    daily = (report.groupBy("Vendor_ID", "Batch_Date")
             .agg(F.coalesce(F.sum("Sale_Amount_USD"), F.lit(0.0)).alias("day_usd")))
    w = (Window.partitionBy("Vendor_ID").orderBy("Batch_Date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("running_usd", F.sum("day_usd").over(w))


def distinct_sales_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sale ids per dump (HyperLogLog++, ~1% error)."""
    lines = landing_lines(spark, tables_dir)
    return (lines.groupBy("Source_File", "Batch_Date")
            .agg(F.approx_count_distinct("Sale_ID", rsd).alias("distinct_sales"))
            .select("Batch_Date", "distinct_sales"))


def usd_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of converted amounts per country.

    ``percentile_approx`` keeps a bounded sketch per group; with the default
    accuracy the rank error is at most 1/10,000 of the group's rows.
    """
    report = daily_run(spark, tables_dir).filter(F.col("Sale_Amount_USD").isNotNull())
    return (report.groupBy("Vendor_Add_Country")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.percentile_approx("Sale_Amount_USD", 0.5, accuracy).alias("p50"),
                 F.percentile_approx("Sale_Amount_USD", 0.95, accuracy).alias("p95")))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per dump by how many days the sale preceded the dump."""
    lines = landing_lines(spark, tables_dir)
    # UTC calendar day of the sale, independent of the session time zone.
    sale_day = F.date_from_unix_date(F.floor(F.unix_micros("Sale_Date") / F.lit(86_400_000_000)).cast("int"))
    lag = F.datediff(F.col("Batch_Date"), sale_day)
    bucket = (F.when(lag.isNull(), "unknown").when(lag < 0, "negative").when(lag == 0, "0")
              .when(lag == 1, "1").when(lag <= 7, "2-7").when(lag <= 30, "8-30")
              .otherwise("over 30"))
    return (lines.withColumn("lag_bucket", bucket).groupBy("Batch_Date", "lag_bucket")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("Sale_ID").alias("distinct_sales")))


def release_likelihood(spark: SparkSession, tables_dir: str,
                       horizons: tuple[int, ...] = (1, 2, 3, 7, 14, 30, 60, 90)) -> DataFrame:
    """Learned release curve: how likely a newly held sale is to be released
    within ``d`` days, per hold reason.

    Each held sale id is one episode from the day it was first held to the
    first later day it was released. Episodes still open at the last batch
    day are censored there, so the curve is a Kaplan-Meier estimate rather
    than a naive share: the release hazard on day ``t`` is released(t) /
    at_risk(t), and the curve is 1 - prod(1 - hazard) over days up to ``d``.

    Output: Hold_Reason, within_days, at_risk (episodes observed that long),
    released (episodes released within that many days), probability.
    """
    lines = landing_lines(spark, tables_dir)
    records = H.replay_holds(lines)
    # A single scalar: the last batch day, where open episodes are censored.
    last_day = lines.agg(F.max("Batch_Date")).first()[0]
    held = (records.filter((F.col("Record") == "held") & F.col("Sale_ID").isNotNull())
            .groupBy("Sale_ID").agg(F.min_by("Hold_Reason", F.struct("Batch_Date", "Hold_Reason"))
                                    .alias("Hold_Reason"),
                                    F.min("Batch_Date").alias("held_on")))
    released = (records.filter((F.col("Record") == "valid") & F.col("Released"))
                .groupBy("Sale_ID").agg(F.min("Batch_Date").alias("released_on")))
    episodes = (held.join(released, "Sale_ID", "left")
                .select("Hold_Reason",
                        F.datediff(F.coalesce("released_on", F.lit(last_day)), "held_on").alias("t"),
                        F.col("released_on").isNotNull().alias("event")))
    # Event and censoring counts per reason and duration: a small table.
    counts = (episodes.groupBy("Hold_Reason", "t")
              .agg(F.count(F.when(F.col("event"), 1)).alias("events"),
                   F.count(F.lit(1)).alias("exits")))
    w_all = Window.partitionBy("Hold_Reason")
    w_after = Window.partitionBy("Hold_Reason").orderBy(F.desc("t")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    w_upto = Window.partitionBy("Hold_Reason").orderBy("t").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    hazard = (counts.withColumn("at_risk", F.sum("exits").over(w_after))
              .withColumn("survive", F.log1p(-F.col("events") / F.col("at_risk")))
              .withColumn("log_surv", F.sum("survive").over(w_upto))
              .withColumn("released_cum", F.sum("events").over(w_upto))
              .withColumn("episodes", F.sum("exits").over(w_all)))
    grid = (hazard.select("Hold_Reason", "episodes").distinct()
            .select("Hold_Reason", "episodes",
                    F.explode(F.array(*[F.lit(h) for h in horizons])).alias("within_days")))
    joined = grid.join(hazard.select("Hold_Reason", "t", "log_surv", "released_cum"),
                       "Hold_Reason").filter(F.col("t") <= F.col("within_days"))
    best = (joined.groupBy("Hold_Reason", "within_days", "episodes")
            .agg(F.max_by("log_surv", "t").alias("log_surv"),
                 F.max("released_cum").alias("released")))
    # Episodes observed for at least d days, or released within d days:
    # computed from the per-(reason, duration) counts, never from episodes.
    observed = (grid.select("Hold_Reason", "within_days")
                .join(counts, "Hold_Reason")
                .groupBy("Hold_Reason", "within_days")
                .agg(F.sum(F.when(F.col("t") >= F.col("within_days"), F.col("exits"))
                           .when(F.col("t") < F.col("within_days"), F.col("events"))
                           .otherwise(0)).cast("bigint").alias("at_risk")))
    return (grid.join(best, ["Hold_Reason", "within_days", "episodes"], "left")
            .join(observed, ["Hold_Reason", "within_days"], "left")
            .select("Hold_Reason", "within_days", "episodes", "at_risk",
                    F.coalesce("released", F.lit(0)).alias("released"),
                    (1 - F.exp(F.coalesce("log_surv", F.lit(0.0)))).alias("probability")))


def dump_text_roundtrip(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Writes the landing lines as one pipe-delimited dump folder per day and
    reads them back with the declared schema.

    ``out_root`` defaults to a fresh folder under the shared checkpoint
    directory. The write is one distributed job partitioned by day.
    """
    root = out_root or shared_work_dir(spark) + "/dumps"
    lines = read_table(spark, tables_dir, "sales_landing")
    delimited.write_dumps_by_day(lines, root, "Source_File")
    return delimited.read_dumps(spark, root, H.DUMP_PREFIX, H.LANDING_DDL, "Source_File")


# ---------------------------------------------------------------------------
# The daily file job
# ---------------------------------------------------------------------------

VALID_PREFIX = "ValidData"
HOLD_PREFIX = "HoldData"
REPORT_PREFIX = "Report"


def retail_daily(spark: SparkSession, in_root: str, out_root: str, run_date,
                 products: DataFrame, rates: DataFrame, vendors: DataFrame,
                 amount_mode: str = "recompute", null_aware: bool = False) -> dict:
    """Runs one day, from dump files to output files.

    Reads ``<in_root>/SalesDump_ddMMyyyy`` with the declared schema and the
    latest hold written before ``run_date`` (an empty hold when there is
    none, so the first run and a run after a gap both work). Writes the
    day's valid rows, hold and enriched report, each as pipe-delimited text
    with a header in its own ``..._ddMMyyyy`` folder, so rerunning a day
    replaces only that day's outputs. The report is written last: its
    presence marks the day as finished.
    """
    landing = delimited.read_daily(spark, in_root, H.DUMP_PREFIX, run_date, H.LANDING_DDL,
                                   header=False, missing_ok=True)
    earlier = [d for d in delimited.list_daily(spark, out_root, HOLD_PREFIX) if d < run_date]
    if earlier:
        hold = delimited.read_daily(spark, out_root, HOLD_PREFIX, earlier[-1], H.HOLD_DDL, header=True)
    else:
        hold = spark.createDataFrame([], H.HOLD_DDL)
    step = H.refine_landing(landing, hold, run_date, null_aware=null_aware, stage=True)
    # The hold read is an earlier day's folder, never the one written here.
    delimited.write_daily(step.valid.select(*H.SALE_COLUMNS), out_root, VALID_PREFIX, run_date)
    delimited.write_daily(step.hold, out_root, HOLD_PREFIX, run_date)
    valid = delimited.read_daily(spark, out_root, VALID_PREFIX, run_date, H.LANDING_DDL, header=True)
    report = R.enrich_sales(valid, products, rates, vendors, amount_mode)
    delimited.write_daily(report, out_root, REPORT_PREFIX, run_date)
    return {"day": run_date, "valid": valid.count()}


def run_retail_days(spark: SparkSession, in_root: str, out_root: str, products: DataFrame,
                    rates: DataFrame, vendors: DataFrame, amount_mode: str = "recompute",
                    null_aware: bool = False) -> list:
    """Runs landed days in date order from the first one without a finished
    report: after a stop, or when a dump lands late. Later days run again
    then, since their hold builds on that day's."""
    finished = {d for d in delimited.list_daily(spark, out_root, REPORT_PREFIX)
                if delimited.has_success_marker(spark, delimited.daily_path(out_root, REPORT_PREFIX, d))}
    done = []
    for day in delimited.list_daily(spark, in_root, H.DUMP_PREFIX):
        if day in finished and not done:
            continue
        done.append(retail_daily(spark, in_root, out_root, day, products, rates, vendors,
                                 amount_mode, null_aware))
    return done


def read_daily_outputs(spark: SparkSession, out_root: str, prefix: str, schema: str) -> DataFrame:
    """Every day's output of one kind, with its ``Batch_Date``."""
    days = delimited.list_daily(spark, out_root, prefix)
    if not days:
        return spark.createDataFrame([], f"Batch_Date DATE, {schema}")
    paths = [delimited.daily_path(out_root, prefix, d) for d in days]
    df = delimited.read_delimited(spark, paths, schema, header=True)
    return df.withColumn("Batch_Date", delimited.label_to_date(F.col("_metadata.file_path"), prefix))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views by name)
# ---------------------------------------------------------------------------

DUPLICATE_DUMP_LINES_SQL = """
SELECT Source_File, Sale_ID, Product_ID, Quantity_Sold, Vendor_ID, Sale_Date, Sale_Amount,
       Sale_Currency, count(*) AS copies
FROM sales_landing
GROUP BY Source_File, Sale_ID, Product_ID, Quantity_Sold, Vendor_ID, Sale_Date, Sale_Amount, Sale_Currency
HAVING count(*) >= 2
"""

RATE_CONFLICTS_SQL = """
SELECT r.Currency_Symbol, r.rate_rows, r.unusable_rows, coalesce(l.n, 0) AS landing_lines
FROM (SELECT Currency_Symbol, count(*) AS rate_rows,
             count(*) FILTER (WHERE Exchange_Value IS NULL OR Exchange_Value = 0) AS unusable_rows
      FROM usd_rates GROUP BY Currency_Symbol) r
LEFT JOIN (SELECT Sale_Currency, count(*) AS n FROM sales_landing GROUP BY Sale_Currency) l
  ON l.Sale_Currency = r.Currency_Symbol
WHERE r.rate_rows > 1 OR r.unusable_rows > 0
"""

LATE_ARRIVAL_BUCKETS_SQL = r"""
WITH t AS (
  SELECT CAST(try_strptime(regexp_extract(Source_File, 'SalesDump_(\d{8})', 1), '%d%m%Y') AS DATE) AS Batch_Date,
         Sale_ID,
         DATE '1970-01-01' + CAST(floor(epoch_us(Sale_Date) / 86400000000) AS INTEGER) AS sale_day
  FROM sales_landing),
b AS (
  SELECT Batch_Date, Sale_ID, Batch_Date - sale_day AS lag FROM t)
SELECT Batch_Date,
       CASE WHEN lag IS NULL THEN 'unknown' WHEN lag < 0 THEN 'negative' WHEN lag = 0 THEN '0'
            WHEN lag = 1 THEN '1' WHEN lag <= 7 THEN '2-7' WHEN lag <= 30 THEN '8-30'
            ELSE 'over 30' END AS lag_bucket,
       count(*) AS lines, count(DISTINCT Sale_ID) AS distinct_sales
FROM b GROUP BY ALL
"""

# Enrichment of given valid rows (registered as view ``valid_rows``).
ENRICHED_REPORT_SQL = """
SELECT v.Batch_Date, v.Sale_ID, v.Product_ID, p.Product_Name, v.Vendor_ID, d.Vendor_Name,
       d.Vendor_Add_City, d.Vendor_Add_State, d.Vendor_Add_Country, v.Quantity_Sold,
       v.Quantity_Sold * p.Product_Price AS Sale_Amount_Currency, v.Sale_Currency,
       CASE WHEN r.Exchange_Value = 0 THEN NULL
            ELSE v.Quantity_Sold * p.Product_Price / r.Exchange_Value END AS Sale_Amount_USD,
       v.Sale_Date
FROM valid_rows v
JOIN products p ON p.Product_ID = v.Product_ID
JOIN usd_rates r ON r.Currency_Symbol = v.Sale_Currency
JOIN vendor_directory d ON d.Vendor_ID = v.Vendor_ID
"""


def _hold_replay_cte(null_aware: bool = False, lines_where: str = "true") -> str:
    """A recursive CTE ``state`` replaying the dumps day by day in DuckDB.

    Iteration ``i`` handles the ``i``-th batch day: it pairs that day's lines
    with the hold left by iteration ``i - 1`` and emits 'valid' rows, the
    new 'hold' rows and one 'tick' row that keeps the recursion going when
    the hold is empty.
    """
    sale = "Sale_ID, Product_ID, Quantity_Sold, Vendor_ID, Sale_Date, Sale_Amount, Sale_Currency"
    if null_aware:
        carry = """h.Sale_ID IS NOT NULL
               AND h.Sale_ID NOT IN (SELECT Sale_ID FROM today WHERE Sale_ID IS NOT NULL)
               AND NOT EXISTS (SELECT 1 FROM today WHERE Sale_ID IS NULL)"""
    else:
        carry = """h.Sale_ID IS NULL
               OR h.Sale_ID NOT IN (SELECT Sale_ID FROM today WHERE Sale_ID IS NOT NULL)"""
    return rf"""
WITH RECURSIVE
lines AS (
  SELECT {sale},
         CAST(try_strptime(regexp_extract(Source_File, 'SalesDump_(\d{{8}})', 1), '%d%m%Y') AS DATE) AS Batch_Date
  FROM sales_landing WHERE {lines_where}),
days AS (
  SELECT Batch_Date, CAST(row_number() OVER (ORDER BY Batch_Date) AS BIGINT) AS i
  FROM (SELECT DISTINCT Batch_Date FROM lines)),
state(i, kind, Sale_ID, Product_ID, Quantity_Sold, Vendor_ID, Sale_Date, Sale_Amount, Sale_Currency,
      Hold_Reason, Held_Date, Released) AS (
  SELECT CAST(0 AS BIGINT), 'tick', CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER),
         CAST(NULL AS VARCHAR), CAST(NULL AS TIMESTAMPTZ), CAST(NULL AS DOUBLE), CAST(NULL AS VARCHAR),
         CAST(NULL AS VARCHAR), CAST(NULL AS DATE), CAST(NULL AS BOOLEAN)
  UNION ALL
  (WITH cur AS (SELECT * FROM state),
        d AS (SELECT * FROM days WHERE i = (SELECT max(i) FROM cur) + 1),
        today AS (SELECT l.* FROM lines l JOIN d USING (Batch_Date)),
        held AS (SELECT * FROM cur WHERE kind = 'hold'),
        pairs AS (
          SELECT t.Sale_ID, t.Product_ID, coalesce(t.Quantity_Sold, h.Quantity_Sold) AS Quantity_Sold,
                 coalesce(t.Vendor_ID, h.Vendor_ID) AS Vendor_ID, t.Sale_Date, t.Sale_Amount,
                 t.Sale_Currency, h.Sale_ID IS NOT NULL AS Released
          FROM today t LEFT JOIN held h ON h.Sale_ID = t.Sale_ID)
   SELECT (SELECT i FROM d), 'valid', {sale}, CAST(NULL AS VARCHAR), CAST(NULL AS DATE), Released
   FROM pairs WHERE Quantity_Sold IS NOT NULL AND Vendor_ID IS NOT NULL
   UNION ALL
   SELECT (SELECT i FROM d), 'hold', {sale},
          CASE WHEN Quantity_Sold IS NULL THEN 'Qty sold is null' ELSE 'Vendor_ID is null' END,
          (SELECT Batch_Date FROM d), NULL
   FROM pairs WHERE Quantity_Sold IS NULL OR Vendor_ID IS NULL
   UNION ALL
   SELECT (SELECT i FROM d), 'hold', {", ".join("h." + c for c in sale.split(", "))},
          h.Hold_Reason, h.Held_Date, NULL
   FROM held h WHERE EXISTS (SELECT 1 FROM d) AND ({carry})
   UNION ALL
   SELECT i, 'tick', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM d)),
replayed AS (SELECT s.*, d.Batch_Date FROM state s JOIN days d USING (i) WHERE s.kind <> 'tick'),
valid_rows AS (
  SELECT Batch_Date, {sale}, Released FROM replayed WHERE kind = 'valid'),
final_hold AS (
  SELECT {sale}, Hold_Reason, Held_Date FROM replayed
  WHERE kind = 'hold' AND i = (SELECT max(i) FROM days))"""


_SALE = "Sale_ID, Product_ID, Quantity_Sold, Vendor_ID, Sale_Date, Sale_Amount, Sale_Currency"
_REPORT_COLUMNS = ("v.Batch_Date, v.Sale_ID, v.Product_ID, p.Product_Name, v.Vendor_ID, d.Vendor_Name, "
                   "d.Vendor_Add_City, d.Vendor_Add_State, d.Vendor_Add_Country, v.Quantity_Sold")


def _report_cte(amount: str) -> str:
    return f""",
report AS (
  SELECT {_REPORT_COLUMNS}, {amount} AS Sale_Amount_Currency, v.Sale_Currency,
         CASE WHEN r.Exchange_Value = 0 THEN NULL ELSE {amount} / r.Exchange_Value END AS Sale_Amount_USD,
         v.Sale_Date
  FROM valid_rows v
  JOIN products p ON p.Product_ID = v.Product_ID
  JOIN usd_rates r ON r.Currency_Symbol = v.Sale_Currency
  JOIN vendor_directory d ON d.Vendor_ID = v.Vendor_ID)"""


_RECOMPUTED = "v.Quantity_Sold * p.Product_Price"
_REPORT_CTE = _hold_replay_cte() + _report_cte(_RECOMPUTED)

VALID_BY_DAY_SQL = _hold_replay_cte() + f"""
SELECT Batch_Date, {_SALE} FROM valid_rows
"""

_VALID_WITHOUT_LATE_DUMP_SQL = _hold_replay_cte(lines_where="Source_File <> 'SalesDump_15022026'") + f"""
SELECT Batch_Date, {_SALE} FROM valid_rows
"""

LATE_DUMP_RESTATEMENT_SQL = f"""
WITH after_it AS MATERIALIZED ({VALID_BY_DAY_SQL}),
     before_it AS MATERIALIZED ({_VALID_WITHOUT_LATE_DUMP_SQL})
SELECT *, 'added' AS change FROM (FROM after_it EXCEPT ALL FROM before_it)
UNION ALL
SELECT *, 'withdrawn' FROM (FROM before_it EXCEPT ALL FROM after_it)
"""

HOLD_BACKLOG_SQL = _hold_replay_cte() + f"""
SELECT {_SALE}, Hold_Reason, Held_Date FROM final_hold
"""

HOLD_SIZE_BY_DAY_SQL = _hold_replay_cte() + """
SELECT Batch_Date, Hold_Reason, count(*) AS held_rows FROM replayed WHERE kind = 'hold'
GROUP BY Batch_Date, Hold_Reason
"""

NULL_AWARE_BACKLOG_SQL = _hold_replay_cte(null_aware=True) + f"""
SELECT {_SALE}, Hold_Reason FROM final_hold
"""

RELEASE_LAG_SQL = _hold_replay_cte() + """
SELECT r.Sale_ID, r.released_on, f.first_seen_on,
       CAST(r.released_on - f.first_seen_on AS INTEGER) AS days_waited
FROM (SELECT DISTINCT Sale_ID, Batch_Date AS released_on FROM valid_rows
      WHERE Released AND Sale_ID IS NOT NULL) r
JOIN (SELECT Sale_ID, min(Batch_Date) AS first_seen_on FROM lines WHERE Sale_ID IS NOT NULL
      GROUP BY Sale_ID) f USING (Sale_ID)
"""

RESENT_SALES_SQL = _hold_replay_cte() + """
SELECT Sale_ID, CAST(count(DISTINCT Batch_Date) AS INTEGER) AS valid_days,
       min(Batch_Date) AS first_valid_on, max(Batch_Date) AS last_valid_on
FROM valid_rows WHERE Sale_ID IS NOT NULL
GROUP BY Sale_ID HAVING count(DISTINCT Batch_Date) >= 2
"""

LOST_SALES_SQL = _hold_replay_cte() + """
SELECT v.Batch_Date, v.Sale_ID, v.Product_ID, v.Vendor_ID, v.Sale_Currency,
       CASE WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.Product_ID = v.Product_ID) THEN 'product'
            WHEN NOT EXISTS (SELECT 1 FROM usd_rates r WHERE r.Currency_Symbol = v.Sale_Currency) THEN 'currency'
            ELSE 'vendor' END AS missing_lookup
FROM valid_rows v
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.Product_ID = v.Product_ID)
   OR NOT EXISTS (SELECT 1 FROM usd_rates r WHERE r.Currency_Symbol = v.Sale_Currency)
   OR NOT EXISTS (SELECT 1 FROM vendor_directory d WHERE d.Vendor_ID = v.Vendor_ID)
"""

DAILY_REPORT_SQL = _REPORT_CTE + """
SELECT * FROM report
"""

FILL_AMOUNT_REPORT_SQL = _hold_replay_cte() + _report_cte(
    "coalesce(v.Sale_Amount, v.Quantity_Sold * p.Product_Price)") + """
SELECT * FROM report
"""

USD_BY_VENDOR_DAY_SQL = _REPORT_CTE + """
SELECT Batch_Date, Vendor_ID, count(*) AS report_rows, CAST(sum(Quantity_Sold) AS BIGINT) AS units,
       sum(Sale_Amount_USD) AS usd_total, count(*) FILTER (WHERE Sale_Amount_USD IS NULL) AS null_usd_rows
FROM report GROUP BY Batch_Date, Vendor_ID
"""

USD_BY_COUNTRY_MONTH_SQL = _REPORT_CTE + """
SELECT CAST(date_trunc('month', Batch_Date) AS DATE) AS month, Vendor_Add_Country,
       count(*) AS report_rows, sum(Sale_Amount_USD) AS usd_total
FROM report GROUP BY ALL
"""

TOP_PRODUCTS_USD_SQL = _REPORT_CTE + """
SELECT month, CAST(rank AS INTEGER) AS rank, Product_ID, usd_total FROM (
  SELECT month, Product_ID, usd_total,
         row_number() OVER (PARTITION BY month ORDER BY usd_total DESC, Product_ID ASC) AS rank
  FROM (SELECT CAST(date_trunc('month', Batch_Date) AS DATE) AS month, Product_ID,
               sum(Sale_Amount_USD) AS usd_total
        FROM report GROUP BY ALL) WHERE usd_total IS NOT NULL)
WHERE rank <= 10
"""

VENDOR_RUNNING_USD_SQL = _REPORT_CTE + """
SELECT Vendor_ID, Batch_Date, day_usd,
       sum(day_usd) OVER (PARTITION BY Vendor_ID ORDER BY Batch_Date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_usd
FROM (SELECT Vendor_ID, Batch_Date, coalesce(sum(Sale_Amount_USD), 0.0) AS day_usd
      FROM report GROUP BY Vendor_ID, Batch_Date)
"""

HOLD_AGING_SQL = _hold_replay_cte() + """
SELECT Hold_Reason,
       CASE WHEN age <= 1 THEN '0-1' WHEN age <= 7 THEN '2-7' WHEN age <= 30 THEN '8-30'
            WHEN age <= 60 THEN '31-60' ELSE 'over 60' END AS age_bucket,
       count(*) AS held_rows, count(DISTINCT Sale_ID) AS distinct_sales
FROM (SELECT *, (SELECT max(Batch_Date) FROM days) - Held_Date AS age FROM final_hold)
GROUP BY ALL
"""


def _as_of_sql(table: str, key: str, sale_key: str, date: str, columns: str) -> str:
    order = ", ".join(f"t.{c} DESC NULLS LAST" for c in columns.split())
    return f"""(SELECT Sale_ID AS sale, t.*, row_number() OVER (PARTITION BY Sale_ID ORDER BY t.{date} DESC, {order}) AS nth
  FROM latest s JOIN {table} t ON t.{key} = s.{sale_key} AND t.{date} < s.Batch_Date + INTERVAL 1 DAY)"""


SALES_LEDGER_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Sale_ID ORDER BY Batch_Date DESC, {", ".join(f"{c} DESC NULLS LAST" for c in L.SALE_COLUMNS)}) AS nth
  FROM ({VALID_BY_DAY_SQL}) WHERE Sale_ID IS NOT NULL),
latest AS MATERIALIZED (SELECT * EXCLUDE (nth) FROM ranked WHERE nth = 1),
p AS {_as_of_sql("products", "Product_ID", "Product_ID", "Product_updated_date", "Product_Name Product_Price")},
r AS {_as_of_sql("usd_rates", "Currency_Symbol", "Sale_Currency", "Exchange_Date", "Currency_Type Exchange_Value")},
v AS {_as_of_sql("vendor_directory", "Vendor_ID", "Vendor_ID", "Vendor_Updated_Date",
                 "Vendor_Name Vendor_Add_Street Vendor_Add_City Vendor_Add_State Vendor_Add_Country")}
SELECT s.Sale_ID, s.Batch_Date, s.Product_ID, p.Product_Name, s.Vendor_ID, v.Vendor_Name, v.Vendor_Add_Country, s.Quantity_Sold,
       s.Sale_Currency, s.Quantity_Sold * p.Product_Price AS Sale_Amount_Currency,
       s.Quantity_Sold * p.Product_Price / nullif(r.Exchange_Value, 0) AS Sale_Amount_USD, s.Sale_Date
FROM latest s JOIN p ON p.sale = s.Sale_ID AND p.nth = 1 JOIN r ON r.sale = s.Sale_ID AND r.nth = 1
JOIN v ON v.sale = s.Sale_ID AND v.nth = 1
"""
