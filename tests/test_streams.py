import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from lakeshore.operators import scd2 as S
from lakeshore.plans import retail, scd2
from lakeshore.sources.delimited import write_dumps_by_day
from lakeshore.streaming import hold_stream, member_stream
from oracle import rows_of


def _set_landing_order(spark, root, names):
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for i, name in enumerate(names):
        for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(root, name)):
            fs.setTimes(status.getPath(), 1_700_000_000_000 + i * 60_000, -1)


def test_hold_stream_restarts_without_losing_or_repeating_days(spark, sf0001, workdir):
    lines = retail.landing_lines(spark, sf0001)
    days = sorted(r[0] for r in lines.select("Batch_Date").distinct().collect())
    dumps, out, ckpt = (os.path.join(workdir, p) for p in ("dumps", "out", "ckpt"))

    def land(day_list):
        part = lines.filter(F.col("Batch_Date").isin(day_list)).drop("Batch_Date").repartition("Source_File")
        return write_dumps_by_day(part, dumps, "Source_File")

    first = land(days[:10])
    _set_landing_order(spark, dumps, sorted(first, key=lambda n: (n[-4:], n[-6:-4], n[-8:-6])))
    hold_stream.run_hold_stream(spark, dumps, out, ckpt, max_files_per_trigger=4).awaitTermination()
    # More days land; the restarted query picks up only the new files.
    second = land(days[10:20])
    _set_landing_order(spark, dumps, sorted(first + second, key=lambda n: (n[-4:], n[-6:-4], n[-8:-6])))
    hold_stream.run_hold_stream(spark, dumps, out, ckpt, max_files_per_trigger=3).awaitTermination()
    got = Counter(rows_of(hold_stream.stream_valid(spark, out)))
    want = Counter(rows_of(retail.valid_by_day(spark, sf0001).filter(F.col("Batch_Date").isin(days[:20]))))
    assert got == want


def test_a_day_in_several_files_is_one_day(spark, workdir):
    # Made-up lines: the second file completes a sale that the first file of the same day sent, so nothing was held yet.
    row = "{}|P1|{}|{}|2026-01-01T00:00:00.000000Z|1.0|usd"
    files = [("01012026", row.format("a", "", "V1")), ("01012026", row.format("a", "5", "")),
             ("02012026", row.format("a", "", "V2")), ("02012026", row.format("b", "1", "V1")), ("03012026", row.format("a", "7", ""))]
    dumps = os.path.join(workdir, "dumps")
    for i, (day, line) in enumerate(files):
        folder = os.path.join(dumps, f"SalesDump_{day}")
        os.makedirs(folder, exist_ok=True)
        path = os.path.join(folder, f"part{i}.csv")
        with open(path, "w") as out:
            out.write(line + "\n")
        os.utime(path, (1_700_000_000 + i * 60,) * 2)
    lines = hold_stream.H.with_batch_date(spark.createDataFrame(
        [(day, *line.split("|")) for day, line in files], "day string, Sale_ID string, Product_ID string, q string, v string, "
        "s string, a string, Sale_Currency string").selectExpr(
            "concat('SalesDump_', day) Source_File", "Sale_ID", "Product_ID", "cast(nullif(q, '') as int) Quantity_Sold",
            "nullif(v, '') Vendor_ID", "cast(s as timestamp) Sale_Date", "cast(a as double) Sale_Amount", "Sale_Currency"))
    want = Counter(rows_of(hold_stream.H.valid_by_day(hold_stream.H.replay_holds(lines))))
    assert want and not any(row[0].day == 1 for row in want)
    for files_per_trigger in (1, None):
        out = os.path.join(workdir, f"out{files_per_trigger}")
        hold_stream.run_hold_stream(spark, dumps, out, out + "-ckpt", max_files_per_trigger=files_per_trigger).awaitTermination()
        assert Counter(rows_of(hold_stream.stream_valid(spark, out))) == want


def test_member_stream_merges_each_extract_once(spark, sf0001, workdir):
    feed = spark.read.parquet(os.path.join(sf0001, "member_feed.parquet"))
    extracts = sorted(r[0] for r in feed.select("extract_date").distinct().collect())
    feed_dir, out, ckpt = (os.path.join(workdir, p) for p in ("feed", "out", "ckpt"))
    initial = spark.read.parquet(os.path.join(sf0001, "member_history.parquet"))
    for i, day in enumerate(extracts[:3]):
        feed.filter(F.col("extract_date") == day).coalesce(1).write.parquet(os.path.join(feed_dir, f"e{i:03d}"))
    member_stream.run_member_stream(spark, os.path.join(feed_dir, "*"), initial, out, ckpt,
                                    max_files_per_trigger=1).awaitTermination()
    for i, day in enumerate(extracts[3:], start=3):
        feed.filter(F.col("extract_date") == day).coalesce(1).write.parquet(os.path.join(feed_dir, f"e{i:03d}"))
    member_stream.run_member_stream(spark, os.path.join(feed_dir, "*"), initial, out, ckpt,
                                    max_files_per_trigger=2).awaitTermination()
    got = member_stream.current_history(spark, out, initial).select(*S.MEMBER_SPEC.columns)
    assert sorted(rows_of(got), key=repr) == sorted(rows_of(scd2.merge_replay(spark, sf0001)), key=repr)


def test_alert_stream_restarts_without_repeating_alerts(spark, sf001, workdir):
    from lakeshore.plans import slots
    from lakeshore.streaming import slot_alerts
    responses = spark.read.parquet(os.path.join(sf001, "api_responses.parquet"))
    cut = responses.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY response_id)")).first()[0]
    landing, sink, ckpt = (os.path.join(workdir, p) for p in ("landing", "sink", "ckpt"))
    accepted = slots.accepted_subscriptions(spark, sf001)
    responses.filter(F.col("response_id") <= cut).write.parquet(os.path.join(landing, "part1"))
    slot_alerts.run_alert_stream(spark, os.path.join(landing, "*"), accepted, sink, ckpt).awaitTermination()
    responses.filter(F.col("response_id") > cut).write.parquet(os.path.join(landing, "part2"))
    slot_alerts.run_alert_stream(spark, os.path.join(landing, "*"), accepted, sink, ckpt).awaitTermination()
    got = Counter(rows_of(spark.read.parquet(sink).select(*slot_alerts.ALERT_COLUMNS)))
    assert got == Counter(rows_of(slots.alerts(spark, sf001)))
