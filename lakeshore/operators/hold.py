"""Hold-and-release of incomplete sales.

A daily dump may send a sale before all of its fields are known. Lines
lacking ``Quantity_Sold`` or ``Vendor_ID`` are held; a later dump with the
same ``Sale_ID`` completes them, taking each missing field from the held row.

Two forms are provided:

* ``refine_landing`` is the daily step: today's lines against yesterday's
  hold, giving today's valid rows and today's hold. The daily file job and
  the stream use it.
* ``replay_holds`` replays a whole history of dumps in one distributed pass.
  The hold of a ``Sale_ID`` only ever changes on days that carry that id, so
  the replay is independent per id:

  - lines are counted per id and day by which fields they have, and the
    day-to-day state runs over these counts, never over the rows;
  - the values held before each day follow from the days that gave them;
  - each line is then joined to what its id had in the hold that day.

  A hot id is a few counts per day until the last join, which Spark can split.

Bag semantics hold throughout: every line pairs with every held row of its
id, so repeated lines and repeated held rows multiply.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType,
                               StringType, StructField, StructType, TimestampType)

from lakeshore.session import checkpoint_root, shared_work_dir
from lakeshore.sources.delimited import label_to_date
from lakeshore.sources.staging import stage_parquet

KEY = "Sale_ID"
QTY = "Quantity_Sold"
VENDOR = "Vendor_ID"
SALE_COLUMNS = ["Sale_ID", "Product_ID", "Quantity_Sold", "Vendor_ID", "Sale_Date",
                "Sale_Amount", "Sale_Currency"]
# Declared schema of a landing dump line, by position.
LANDING_DDL = ("Sale_ID STRING, Product_ID STRING, Quantity_Sold INT, Vendor_ID STRING, "
               "Sale_Date TIMESTAMP, Sale_Amount DOUBLE, Sale_Currency STRING")
# Hold rows: the landing columns, the reason and the day the row was written.
HOLD_DDL = LANDING_DDL + ", Hold_Reason STRING, Held_Date DATE"
# Hold reasons, in the order the rules are checked.
QTY_REASON = "Qty sold is null"
VENDOR_REASON = "Vendor_ID is null"
DUMP_PREFIX = "SalesDump"


def with_batch_date(landing: DataFrame, source_col: str = "Source_File",
                    prefix: str = DUMP_PREFIX) -> DataFrame:
    """Adds ``Batch_Date``, the day encoded in the dump name."""
    return landing.withColumn("Batch_Date", label_to_date(F.col(source_col), prefix))


# ---------------------------------------------------------------------------
# The daily step
# ---------------------------------------------------------------------------

def match_held(landing: DataFrame, hold: DataFrame, key: str = KEY) -> DataFrame:
    """Pairs every incoming line with every held row of its key, if any.

    The held row is packed into one struct column ``_held`` so that its
    columns never clash with the line's; NULL keys match nothing.
    """
    held = hold.select(F.col(key).alias("_held_key"), F.struct(*hold.columns).alias("_held"))
    return landing.join(held, landing[key] == held["_held_key"], "left").drop("_held_key")


def backfill_fields(joined: DataFrame, cols: tuple[str, ...] = (QTY, VENDOR)) -> DataFrame:
    """The line's value wins; the held value fills only a NULL."""
    out = joined
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_held.{c}")))
    return out


def valid_rows(df: DataFrame, required: tuple[str, ...] = (QTY, VENDOR)) -> DataFrame:
    """Rows whose required columns are all present; zero and negative pass."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def hold_reason(reasons: tuple[tuple[str, str], ...] = ((QTY, QTY_REASON), (VENDOR, VENDOR_REASON))):
    """Column: the first reason whose column is NULL."""
    expr = None
    for c, text in reasons:
        expr = F.when(F.col(c).isNull(), F.lit(text)) if expr is None else expr.when(F.col(c).isNull(), F.lit(text))
    return expr


def invalid_rows(df: DataFrame, reasons: tuple[tuple[str, str], ...] = (
        (QTY, QTY_REASON), (VENDOR, VENDOR_REASON))) -> DataFrame:
    """Rows missing a required column, with ``Hold_Reason`` (first rule wins)."""
    cond = F.lit(False)
    for c, _ in reasons:
        cond = cond | F.col(c).isNull()
    return df.filter(cond).withColumn("Hold_Reason", hold_reason(reasons))


def carry_forward(hold: DataFrame, landing: DataFrame, key: str = KEY,
                  null_aware: bool = False, null_key_today: bool | None = None) -> DataFrame:
    """Held rows whose key is not resent today; they keep their reason.

    By default a left anti join: held rows with a NULL key always stay.
    ``null_aware`` reproduces a ``NOT IN`` subquery instead: NULL-key rows
    are dropped, and a NULL key among today's lines drops every held row.
    Whether today has a NULL key is a single existence probe unless the
    caller already knows it (``null_key_today``).
    """
    ids = landing.select(F.col(key).alias("_today_key"))
    carried = hold.join(ids, hold[key] == ids["_today_key"], "left_anti")
    if not null_aware:
        return carried
    if null_key_today is None:
        null_key_today = has_null_key(landing, key)
    if null_key_today:
        return carried.limit(0)
    return carried.filter(F.col(key).isNotNull())


def has_null_key(landing: DataFrame, key: str = KEY) -> bool:
    return not landing.filter(F.col(key).isNull()).limit(1).isEmpty()


def next_hold(invalid: DataFrame, carried: DataFrame) -> DataFrame:
    """New hold = today's invalid rows plus the carried rows."""
    return invalid.unionByName(carried)


@dataclass
class RefineResult:
    """Outputs of one hold-and-release step."""
    valid: DataFrame      # today's valid rows, with Released (paired with a held row)
    hold: DataFrame       # the new hold, HOLD_DDL columns
    consumed: DataFrame   # held rows that left the hold today, with Left_On


def _ensure_hold_columns(hold: DataFrame) -> DataFrame:
    if "Held_Date" not in hold.columns:
        hold = hold.withColumn("Held_Date", F.lit(None).cast(DateType()))
    return hold.select(*SALE_COLUMNS, "Hold_Reason", "Held_Date")


def refine_landing(landing: DataFrame, hold: DataFrame, run_date: dt.date,
                   key: str = KEY, null_aware: bool = False,
                   null_key_today: bool | None = None, stage: bool = False) -> RefineResult:
    """One batch of hold-and-release.

    ``landing`` holds today's lines (the landing columns), ``hold`` the hold
    written by the previous run. Quantity and vendor come from the line,
    else from the held row; every other column comes from the line. With
    ``stage`` the paired lines are checkpointed once, so writing both the
    valid rows and the new hold does not run the join twice.
    """
    hold = _ensure_hold_columns(hold)
    landing = landing.select(*SALE_COLUMNS)
    if null_aware and null_key_today is None:
        null_key_today = has_null_key(landing, key)
    paired = backfill_fields(match_held(landing, hold, key)).withColumn(
        "Released", F.col("_held").isNotNull())
    if stage:
        checkpoint_root(landing.sparkSession)
        paired = paired.checkpoint()
    valid = valid_rows(paired).select(*SALE_COLUMNS, "Released")
    invalid = (invalid_rows(paired)
               .withColumn("Held_Date", F.lit(run_date).cast(DateType()))
               .select(*SALE_COLUMNS, "Hold_Reason", "Held_Date"))
    carried = carry_forward(hold, landing, key, null_aware, null_key_today)
    new_hold = next_hold(invalid, carried)
    ids = landing.select(F.col(key).alias("_today_key"))
    consumed = hold.join(ids, hold[key] == ids["_today_key"], "left_semi")
    if null_aware:
        # Under NOT IN every held row that is not carried leaves the hold.
        consumed = hold if null_key_today else consumed.unionByName(
            hold.filter(F.col(key).isNull()))
    consumed = consumed.withColumn("Left_On", F.lit(run_date).cast(DateType()))
    return RefineResult(valid=valid, hold=new_hold, consumed=consumed)


# ---------------------------------------------------------------------------
# Whole-history replay
# ---------------------------------------------------------------------------

# One row per valid pair ('valid') or per held row over its life ('held').
# For 'held' rows Batch_Date is the day the row was written by a landing
# line and Left_On the day it left the hold (NULL while still held).
RECORD_SCHEMA = StructType([
    StructField("Record", StringType()),
    StructField("Batch_Date", DateType()),
    StructField("Sale_ID", StringType()),
    StructField("Product_ID", StringType()),
    StructField("Quantity_Sold", IntegerType()),
    StructField("Vendor_ID", StringType()),
    StructField("Sale_Date", TimestampType()),
    StructField("Sale_Amount", DoubleType()),
    StructField("Sale_Currency", StringType()),
    StructField("Hold_Reason", StringType()),
    StructField("Left_On", DateType()),
    StructField("Released", BooleanType()),
])
_RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]
# The day given to the rows of a starting hold: before every batch.
_START = dt.date(1600, 1, 1)
# Bits that mark the ids of incomplete lines: 64 in each of up to a million broadcast rows.
HELD_ID_BITS = 1 << 26


def _records(df: DataFrame, **cols) -> DataFrame:
    return df.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in _RECORD_COLUMNS])


def _advance_hold(state, day):
    """One day of one id, over counts of held rows instead of the rows.

    ``state`` counts the rows held before the day by what they know: only a
    quantity, only a vendor, neither, or both (in a starting hold). ``live``
    lists the days whose lines gave the held values, with the number of held
    rows per such line. ``day`` counts the day's lines in the same way.
    """
    none = F.lit(0).cast("long")
    # Under the NOT IN rule the hold may have been emptied since the id's last day.
    kept = lambda count: F.when(state["left_on"] < day["day"], none).otherwise(count)
    qty, vendor, neither = kept(state["qty"]), kept(state["vendor"]), kept(state["neither"])
    alone = qty + vendor + neither + kept(state["both"]) == 0
    # A line stays held once per held row that lacks the same field.
    qty_stays = F.when(alone, 1).otherwise(qty + neither)
    vendor_stays = F.when(alone, 1).otherwise(vendor + neither)
    neither_stays = F.when(alone, 1).otherwise(0)
    live = F.when(state["left_on"] < day["day"], F.slice(state["live"], 1, 0)).otherwise(state["live"])
    # Lines with neither field pass held values on, once per line.
    passed_on = F.when(day["neither"] > 0, F.transform(live, lambda o: F.struct(
        o["origin"].alias("origin"), (o["qty"] * day["neither"]).alias("qty"),
        (o["vendor"] * day["neither"]).alias("vendor"), (o["neither"] * day["neither"]).alias("neither"),
        (o["both"] * 0).alias("both")))).otherwise(F.slice(live, 1, 0))
    passed_on = F.filter(passed_on, lambda o: o["qty"] + o["vendor"] + o["neither"] > 0)
    starts = day["day"] == F.lit(_START)
    own = F.struct(
        day["day"].alias("origin"),
        F.when(day["qty"] > 0, qty_stays).otherwise(0).cast("long").alias("qty"),
        F.when(day["vendor"] > 0, vendor_stays).otherwise(0).cast("long").alias("vendor"),
        F.when(day["neither"] > 0, neither_stays).otherwise(0).cast("long").alias("neither"),
        F.when(starts & (day["both"] > 0), 1).otherwise(0).cast("long").alias("both"))
    new = F.filter(F.array(own), lambda o: o["qty"] + o["vendor"] + o["neither"] + o["both"] > 0)
    return F.struct(
        (day["qty"] * qty_stays + day["neither"] * qty).cast("long").alias("qty"),
        (day["vendor"] * vendor_stays + day["neither"] * vendor).cast("long").alias("vendor"),
        (day["neither"] * F.when(alone, 1).otherwise(neither)).cast("long").alias("neither"),
        F.when(starts, day["both"]).otherwise(none).alias("both"),
        day["left_on"].alias("left_on"),
        F.concat(passed_on, new).alias("live"),
        F.concat(state["days"], F.array(F.struct(
            day["day"].alias("day"), day["left_on"].alias("left_on"), live.alias("live")))).alias("days"))


_STATE_TYPE = ("struct<qty:bigint,vendor:bigint,neither:bigint,both:bigint,left_on:date,"
               "live:array<{live}>,days:array<struct<day:date,left_on:date,live:array<{live}>>>>"
               .format(live="struct<origin:date,qty:bigint,vendor:bigint,neither:bigint,both:bigint>"))


def _holds_met(keyed: DataFrame, null_days: list[dt.date]) -> DataFrame:
    """What the lines of each id and day meet in the hold.

    One row per id, day and distinct held pair of values with its number of
    held rows, ``_rows``; one row with NULL ``_rows`` where the hold has
    nothing. ``_left_on`` is when rows written that day leave the hold. Ids
    that never need a hold are left out. An id is reduced to one entry per
    batch day before its days meet in one row.
    """
    has_qty, has_vendor = F.col(QTY).isNotNull(), F.col(VENDOR).isNotNull()
    by_day = keyed.groupBy(KEY, F.col("Batch_Date").alias("day")).agg(
        F.count_if(has_qty & ~has_vendor).alias("qty"), F.count_if(~has_qty & has_vendor).alias("vendor"),
        F.count_if(~has_qty & ~has_vendor).alias("neither"), F.count_if(has_qty & has_vendor).alias("both"))
    gap = (F.col("qty") + F.col("vendor") + F.col("neither") > 0) | (F.col("day") == F.lit(_START))
    by_id = (by_day.groupBy(KEY)
             .agg(F.array_sort(F.collect_list(F.struct("day", "qty", "vendor", "neither", "both"))).alias("days"),
                  F.bool_or(gap).alias("gap"))
             .where("gap"))

    def with_end(day, i):
        left_on = F.get("days", i + 1)["day"]
        if null_days:
            emptied = F.array_min(F.filter(F.lit(null_days), lambda n: n > day["day"]))
            left_on = F.least(left_on, emptied)
        return F.struct(*[day[c].alias(c) for c in ("day", "qty", "vendor", "neither", "both")],
                        left_on.alias("left_on"))

    empty = F.from_json(F.lit('{"qty":0,"vendor":0,"neither":0,"both":0,"live":[],"days":[]}'), _STATE_TYPE)
    met = (by_id.withColumn("days", F.transform("days", with_end))
           .select(KEY, F.explode(F.aggregate("days", empty, _advance_hold)["days"]).alias("d"))
           .select(KEY, "d.day", "d.left_on", F.explode_outer("d.live").alias("o")))
    # The held values themselves come from the lines of the day that gave them.
    values = (keyed.where(~has_qty | ~has_vendor | (F.col("Batch_Date") == F.lit(_START)))
              .groupBy(F.col(KEY).alias("_id"), F.col("Batch_Date").alias("_origin"),
                       F.col(QTY).alias("_held_qty"), F.col(VENDOR).alias("_held_vendor"))
              .agg(F.count("*").alias("_lines")))
    per_line = (F.when(F.col("_held_qty").isNotNull() & F.col("_held_vendor").isNotNull(), F.col("o.both"))
                .when(F.col("_held_qty").isNotNull(), F.col("o.qty"))
                .when(F.col("_held_vendor").isNotNull(), F.col("o.vendor")).otherwise(F.col("o.neither")))
    return (met.join(values, (F.col(KEY) == F.col("_id")) & (F.col("o.origin") == F.col("_origin")), "left")
            .select(F.col(KEY).alias("_id"), F.col("day").alias("_day"), F.col("left_on").alias("_left_on"),
                    "_held_qty", "_held_vendor", (F.col("_lines") * per_line).alias("_rows"))
            .where("_rows is null or _rows > 0"))


def _with_may_meet(rows: DataFrame, incomplete: Column) -> DataFrame:
    """``rows`` with ``_may_meet``: false where no row of the id is incomplete.

    The ids of incomplete rows are marked in a bit field by their hashes. Its size
    has a bound whatever the number of rows, so every task can hold it; the more
    ids are marked, the more complete rows pass that needn't.
    """
    place = F.pmod(F.xxhash64(KEY), F.lit(HELD_ID_BITS))
    word, bit = F.shiftright(place, 6), (place % 64).cast("int")
    marked = (rows.where(F.col(KEY).isNotNull() & incomplete).select(word.alias("_word"), bit.alias("_bit"))
              .groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits")))
    return (rows.join(F.broadcast(marked), word == F.col("_word"), "left")
            .withColumn("_may_meet", F.col(KEY).isNotNull() & F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False)))
            .drop("_word", "_bits"))


def replay_holds(lines: DataFrame, null_aware: bool = False,
                 initial_hold: DataFrame | None = None) -> DataFrame:
    """Replays every batch day of ``lines`` in date order.

    ``lines`` holds the landing columns and ``Batch_Date``; the replay
    starts from ``initial_hold`` (HOLD_DDL columns), or from an empty hold.
    Returns RECORD_SCHEMA rows: one 'valid' row per valid pair per day, and
    one 'held' row per held row, written on ``Batch_Date`` and leaving the
    hold on ``Left_On``.

    With ``null_aware`` the carry-forward follows the ``NOT IN`` rule: a
    held row is dropped on any later day whose file has a NULL id, and
    held rows without an id never carry over.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    none_str, none_date = F.lit(None).cast(StringType()), F.lit(None).cast(DateType())
    lines = lines.select(*SALE_COLUMNS, "Batch_Date", none_str.alias("Hold_Reason"),
                         none_date.alias("Held_Date"))
    rows = lines
    if initial_hold is not None:
        rows = rows.unionByName(_ensure_hold_columns(initial_hold).withColumn("Batch_Date", F.lit(_START)))
    started = F.lit(False) if initial_hold is None else F.col("Batch_Date") == F.lit(_START)
    complete = F.col(QTY).isNotNull() & F.col(VENDOR).isNotNull() & ~started
    written_on = F.when(started, F.col("Held_Date")).otherwise(F.col("Batch_Date"))

    all_days, null_days = [], []
    if null_aware:
        # One entry per batch file, so both lists are bounded by the calendar.
        seen = lines.groupBy("Batch_Date").agg(F.bool_or(F.col(KEY).isNull())).collect()
        all_days = sorted(day for day, _ in seen)
        null_days = sorted(day for day, has_null in seen if has_null)

    # Most lines are complete and their ids never were otherwise: they are valid
    # where they are read. Rows without an id never pair either: complete ones are
    # valid, incomplete ones held (for good, or until the next day under NOT IN).
    next_day = none_date
    if all_days:
        next_day = F.array_min(F.filter(F.lit(all_days), lambda d: d > F.col("Batch_Date")))
    rows = _with_may_meet(rows, ~complete)
    alone = _records(
        rows.where(~F.col("_may_meet")),
        Record=F.when(complete, "valid").otherwise("held"), Batch_Date=written_on,
        Hold_Reason=F.coalesce("Hold_Reason", hold_reason()),
        # Asked of the id too, so that Spark works out the next day for these few rows only.
        Left_On=F.when(F.col(KEY).isNull() & ~complete, next_day), Released=F.when(complete, False))

    # The others, and what they meet in the hold, are written once to the shared
    # checkpoint folder, so reports that read the records twice don't work them out again.
    keyed = stage_parquet(rows.where("_may_meet").drop("_may_meet"), shared_work_dir(spark))
    met = stage_parquet(_holds_met(keyed, null_days), shared_work_dir(spark))
    paired = (keyed.join(met, (F.col(KEY) == F.col("_id")) & (F.col("Batch_Date") == F.col("_day")), "left")
              .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.coalesce("_rows", F.lit(1)))))
              .withColumn(QTY, F.coalesce(QTY, "_held_qty")).withColumn(VENDOR, F.coalesce(VENDOR, "_held_vendor")))
    return alone.unionByName(_records(
        paired, Record=F.when(complete, "valid").otherwise("held"), Batch_Date=written_on,
        Hold_Reason=F.coalesce("Hold_Reason", hold_reason()), Left_On=F.when(~complete, F.col("_left_on")),
        Released=F.when(complete, F.col("_rows").isNotNull())))


def valid_by_day(records: DataFrame) -> DataFrame:
    """Each day's valid rows from a replay."""
    return records.filter(F.col("Record") == "valid").select("Batch_Date", *SALE_COLUMNS)


def late_dump_restatement(lines: DataFrame, late_day: dt.date) -> DataFrame:
    """What a dump that lands after later days have run changes in their valid rows.

    ``lines`` holds the landing columns and ``Batch_Date``, those of ``late_day``
    included. Returns one row per copy to change: the columns of
    ``valid_by_day`` and ``change``, 'added' or 'withdrawn'. No lines on that day, no rows.

    Only sales of the late dump can change, so no others are replayed. Each runs
    twice in one replay, with and without the late lines, as two sales whose ids
    differ in their first letter. Late lines without an id never pair and are just added.
    """
    late = F.col("Batch_Date") == F.lit(late_day)
    lines = lines.select(*SALE_COLUMNS, "Batch_Date")
    sales = lines.where(late & F.col(KEY).isNotNull()).select(KEY).distinct()
    runs = F.when(late, F.array(F.lit("+"))).otherwise(F.array(F.lit("+"), F.lit("-")))
    twice = (lines.join(sales, KEY, "left_semi").unionByName(lines.where(late & F.col(KEY).isNull()))
             .withColumn("_run", F.explode(runs)).withColumn(KEY, F.concat("_run", KEY)).drop("_run"))
    # Before the late day nothing differs. Without an id, only the late lines are there.
    valid = valid_by_day(replay_holds(twice)).where(F.col("Batch_Date") >= F.lit(late_day))
    more = F.when(F.startswith(F.col(KEY), F.lit("-")), -1).otherwise(1)
    # Amounts are compared as text, since grouping would take -0.0 for 0.0.
    net = (valid.withColumn("_more", more).withColumn(KEY, F.substr(KEY, F.lit(2)))
           .withColumn("Sale_Amount", F.col("Sale_Amount").cast("string"))
           .groupBy("Batch_Date", *SALE_COLUMNS).agg(F.sum("_more").alias("_more")).where("_more != 0")
           .withColumn("Sale_Amount", F.col("Sale_Amount").cast("double")))
    return (net.withColumn("change", F.when(F.col("_more") > 0, "added").otherwise("withdrawn"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.abs("_more"))))
            .select("Batch_Date", *SALE_COLUMNS, "change"))


def hold_backlog(records: DataFrame) -> DataFrame:
    """The hold left after the last day, with the day each row was written."""
    return (records.filter((F.col("Record") == "held") & F.col("Left_On").isNull())
            .select(*SALE_COLUMNS, "Hold_Reason", F.col("Batch_Date").alias("Held_Date")))


def hold_size_by_day(records: DataFrame, batch_days: DataFrame) -> DataFrame:
    """Rows in each day's written hold, by reason.

    A held row is in the hold written on every batch day from the day it was
    written up to, not including, the day it left. Instead of expanding rows
    over days, each row adds +1 on its first day and -1 on the day it left;
    a running sum over the (few) batch days per reason gives the sizes.
    """
    held = records.filter(F.col("Record") == "held")
    starts = held.select(F.col("Batch_Date").alias("day"), "Hold_Reason", F.lit(1).alias("d"))
    ends = held.filter(F.col("Left_On").isNotNull()).select(
        F.col("Left_On").alias("day"), "Hold_Reason", F.lit(-1).alias("d"))
    deltas = starts.unionByName(ends).groupBy("day", "Hold_Reason").agg(F.sum("d").alias("d"))
    # Every batch day for each of the (fixed) reasons; both lists are tiny.
    grid = batch_days.select(F.col("Batch_Date").alias("day")).distinct().select(
        "day", F.explode(F.array(F.lit(QTY_REASON), F.lit(VENDOR_REASON))).alias("Hold_Reason"))
    w = Window.partitionBy("Hold_Reason").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(deltas, ["day", "Hold_Reason"], "left")
            .withColumn("held_rows", F.sum(F.coalesce(F.col("d"), F.lit(0))).over(w))
            .filter(F.col("held_rows") > 0)
            .select(F.col("day").alias("Batch_Date"), "Hold_Reason",
                    F.col("held_rows").cast("bigint").alias("held_rows")))


def release_lag(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Per released id and day: first arrival, release day and days waited."""
    released = (records.filter((F.col("Record") == "valid") & F.col("Released"))
                .select(KEY, F.col("Batch_Date").alias("released_on")).distinct())
    first_seen = (lines.filter(F.col(KEY).isNotNull()).groupBy(KEY)
                  .agg(F.min("Batch_Date").alias("first_seen_on")))
    return (released.join(first_seen, KEY, "inner")
            .select(KEY, "released_on", "first_seen_on",
                    F.datediff("released_on", "first_seen_on").cast("int").alias("days_waited")))
