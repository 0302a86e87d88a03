import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute_hold
from lakeshore.operators import hold as H
from lakeshore.plans import retail
from lakeshore.sources import delimited
from oracle import assert_same


def _lines(spark, tables):
    return retail.landing_lines(spark, tables)


def _brute(spark, tables, null_aware=False):
    rows = [r.asDict() for r in _lines(spark, tables).drop("Source_File").collect()]
    return brute_hold.replay(rows, null_aware=null_aware)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_replay_matches_day_by_day_loop(spark, request, which):
    tables = request.getfixturevalue(which)
    valid, final, sizes, released, _ = _brute(spark, tables)
    assert Counter(map(tuple, retail.valid_by_day(spark, tables).collect())) == valid
    assert Counter(map(tuple, retail.hold_backlog(spark, tables).collect())) == final
    assert {(r[0], r[1]): r[2] for r in retail.hold_by_day(spark, tables).collect()} == dict(+sizes)
    lag = {(r["Sale_ID"], r["released_on"]): r for r in retail.release_lag(spark, tables).collect()}
    assert set(lag) == set(released)
    first_seen = {}
    for r in _lines(spark, tables).filter(F.col("Sale_ID").isNotNull()).collect():
        first_seen[r["Sale_ID"]] = min(first_seen.get(r["Sale_ID"], r["Batch_Date"]), r["Batch_Date"])
    for (sid, day), r in lag.items():
        assert r["first_seen_on"] == first_seen[sid] and r["days_waited"] == (day - first_seen[sid]).days


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_null_aware_backlog_matches_loop(spark, request, which):
    tables = request.getfixturevalue(which)
    _, final, _, _, _ = _brute(spark, tables, null_aware=True)
    want = Counter(k[:-1] for k in final.elements())
    assert Counter(map(tuple, retail.hold_null_aware(spark, tables).collect())) == want


def _made_up_lines(spark):
    # Made-up dumps: a hot id sent many times with gaps and repeats, NULL ids,
    # exact repeats that multiply, a late correction and a still-open sale.
    d = [dt.date(2026, 1, i) for i in range(1, 7)]
    ts = dt.datetime(2026, 1, 1, 10, 0, 0, 123456)
    rows = [
        ("HOT", "P1", None, "V1", ts, 1.0, "USD", d[0]), ("HOT", "P1", None, "V1", ts, 1.0, "USD", d[0]),
        ("HOT", "P1", 2, None, ts, 2.0, "USD", d[1]), ("HOT", "P1", None, None, ts, 3.0, "USD", d[2]),
        ("HOT", "P2", None, None, ts, 4.0, "EUR", d[3]), ("HOT", "P2", 5, "V2", ts, 5.0, "EUR", d[4]),
        ("HOT", "P2", None, "V3", ts, 6.0, "EUR", d[5]),
        ("A", "P3", None, "V1", ts, None, "USD", d[0]), ("A", "P3", 1, None, ts, None, "USD", d[4]),
        ("B", "P4", 3, None, ts, 1.5, " usd", d[1]), ("B", "P4", 3, None, ts, 1.5, " usd", d[1]),
        (None, "P5", 1, "V1", ts, 1.0, "USD", d[2]), (None, "P5", None, "V1", ts, 1.0, "USD", d[3]),
        ("C", "P6", 0, "V9", ts, 0.0, "XTS", d[0]), ("C", "P6", -1, "V9", ts, 0.0, "XTS", d[3]),
    ]
    schema = H.LANDING_DDL + ", Batch_Date DATE"
    return spark.createDataFrame(rows, schema), [dict(zip(brute_hold.SALE + ("Batch_Date",), r)) for r in rows]


@pytest.mark.parametrize("null_aware", [False, True])
def test_hot_ids_match_loop(spark, null_aware):
    df, rows = _made_up_lines(spark)
    rec = H.replay_holds(df, null_aware=null_aware)
    valid, final, sizes, _, _ = brute_hold.replay(rows, null_aware=null_aware)
    assert Counter(map(tuple, H.valid_by_day(rec).collect())) == valid
    assert Counter(map(tuple, H.hold_backlog(rec).collect())) == final
    got_sizes = {(r[0], r[1]): r[2] for r in H.hold_size_by_day(rec, df.select("Batch_Date")).collect()}
    assert got_sizes == dict(+sizes)


def test_replay_resumes_from_a_hold_snapshot(spark, odd):
    lines = _lines(spark, odd)
    days = sorted(r[0] for r in lines.select("Batch_Date").distinct().collect())
    cut = days[len(days) // 2]
    first = H.replay_holds(lines.filter(F.col("Batch_Date") < cut))
    hold = H.hold_backlog(first)
    second = H.replay_holds(lines.filter(F.col("Batch_Date") >= cut), initial_hold=hold)
    both = Counter(map(tuple, H.valid_by_day(first).collect())) + Counter(map(tuple, H.valid_by_day(second).collect()))
    assert both == Counter(map(tuple, retail.valid_by_day(spark, odd).collect()))
    assert Counter(map(tuple, H.hold_backlog(second).collect())) == \
        Counter(map(tuple, retail.hold_backlog(spark, odd).collect()))


def test_daily_file_job_reruns_gaps_and_restarts(spark, sf0001, workdir):
    lines = _lines(spark, sf0001)
    days = sorted(r[0] for r in lines.select("Batch_Date").distinct().collect())[:6]
    some = lines.filter(F.col("Batch_Date").isin(days))
    dumps = os.path.join(workdir, "in")
    delimited.write_dumps_by_day(some.drop("Batch_Date"), dumps, "Source_File")
    products, rates, vendors = retail._lookups(spark, sf0001)
    out = os.path.join(workdir, "out")
    # First run stops after three days; the restart resumes at the fourth.
    for day in days[:3]:
        retail.retail_daily(spark, dumps, out, day, products, rates, vendors)
    ran = retail.run_retail_days(spark, dumps, out, products, rates, vendors)
    assert [r["day"] for r in ran] == days[3:]
    want_valid = Counter(map(tuple, H.valid_by_day(H.replay_holds(some)).collect()))
    got = retail.read_daily_outputs(spark, out, retail.VALID_PREFIX, H.LANDING_DDL)
    assert Counter(map(tuple, got.select("Batch_Date", *H.SALE_COLUMNS).collect())) == want_valid
    # Rerunning a middle day replaces only that day's outputs.
    before = {d: sorted(map(tuple, retail.read_daily_outputs(spark, out, retail.REPORT_PREFIX, "x STRING")
                            .filter(F.col("Batch_Date") == d).collect())) for d in days}
    retail.retail_daily(spark, dumps, out, days[2], products, rates, vendors)
    after = {d: sorted(map(tuple, retail.read_daily_outputs(spark, out, retail.REPORT_PREFIX, "x STRING")
                           .filter(F.col("Batch_Date") == d).collect())) for d in days}
    assert before == after
    # A day after a gap starts from the latest earlier hold.
    gap_out = os.path.join(workdir, "gap")
    retail.retail_daily(spark, dumps, gap_out, days[0], products, rates, vendors)
    retail.retail_daily(spark, dumps, gap_out, days[2], products, rates, vendors)
    assert delimited.list_daily(spark, gap_out, retail.HOLD_PREFIX) == [days[0], days[2]]


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_dump_text_round_trip_is_exact(spark, request, which, workdir):
    tables = request.getfixturevalue(which)
    back = retail.dump_text_roundtrip(spark, tables, os.path.join(workdir, "dumps"))
    original = spark.read.parquet(os.path.join(tables, "sales_landing.parquet"))
    assert back.columns == original.columns
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, original.collect()))
    names = {n for n in os.listdir(os.path.join(workdir, "dumps")) if n.startswith("SalesDump_")}
    assert names == {r[0] for r in original.select("Source_File").distinct().collect()}


CASES = [
    (retail.valid_by_day, retail.VALID_BY_DAY_SQL),
    (retail.hold_backlog, retail.HOLD_BACKLOG_SQL),
    (retail.hold_by_day, retail.HOLD_SIZE_BY_DAY_SQL),
    (retail.hold_null_aware, retail.NULL_AWARE_BACKLOG_SQL),
    (retail.release_lag, retail.RELEASE_LAG_SQL),
    (retail.resent_sales, retail.RESENT_SALES_SQL),
    (retail.lost_sales, retail.LOST_SALES_SQL),
    (retail.daily_run, retail.DAILY_REPORT_SQL),
    (retail.enrich_fill_amount, retail.FILL_AMOUNT_REPORT_SQL),
    (retail.usd_by_vendor_day, retail.USD_BY_VENDOR_DAY_SQL),
    (retail.usd_by_country_month, retail.USD_BY_COUNTRY_MONTH_SQL),
    (retail.top_products_usd, retail.TOP_PRODUCTS_USD_SQL),
    (retail.vendor_running_usd, retail.VENDOR_RUNNING_USD_SQL),
    (retail.hold_aging, retail.HOLD_AGING_SQL),
    (retail.duplicate_lines, retail.DUPLICATE_DUMP_LINES_SQL),
    (retail.rate_conflicts, retail.RATE_CONFLICTS_SQL),
    (retail.late_arrivals, retail.LATE_ARRIVAL_BUCKETS_SQL),
    (retail.late_dump_restatement, retail.LATE_DUMP_RESTATEMENT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same(query(spark, tables), tables, sql)


@pytest.mark.parametrize("mode", ["recompute", "fill"])
def test_enrichment_matches_sql_over_the_valid_rows(spark, odd, mode, workdir):
    valid = retail.valid_by_day(spark, odd)
    path = os.path.join(workdir, "tables")
    os.makedirs(path)
    valid.write.parquet(os.path.join(path, "valid_rows.parquet"))
    for t in ("products", "usd_rates", "vendor_directory"):
        spark.read.parquet(os.path.join(odd, f"{t}.parquet")).write.parquet(os.path.join(path, f"{t}.parquet"))
    sql = retail.ENRICHED_REPORT_SQL
    if mode == "fill":
        sql = sql.replace("v.Quantity_Sold * p.Product_Price AS", "coalesce(v.Sale_Amount, v.Quantity_Sold * p.Product_Price) AS") \
                 .replace("ELSE v.Quantity_Sold * p.Product_Price / r.Exchange_Value",
                          "ELSE coalesce(v.Sale_Amount, v.Quantity_Sold * p.Product_Price) / r.Exchange_Value")
    assert_same(retail.daily_report(spark, odd, mode), path, sql)


def test_lost_resent_and_totals_agree_with_the_report(spark, odd):
    valid = retail.valid_by_day(spark, odd)
    report = retail.daily_run(spark, odd)
    lost = retail.lost_sales(spark, odd)
    products, rates, vendors = retail._lookups(spark, odd)
    distinct_ok = (valid.join(products.select("Product_ID").distinct(), "Product_ID", "left_semi")
                   .join(rates.select(F.col("Currency_Symbol").alias("Sale_Currency")).distinct(), "Sale_Currency", "left_semi")
                   .join(vendors.select("Vendor_ID").distinct(), "Vendor_ID", "left_semi"))
    assert distinct_ok.count() + lost.count() == valid.count()
    resent = {r["Sale_ID"]: r for r in retail.resent_sales(spark, odd).collect()}
    days = {}
    for r in valid.filter(F.col("Sale_ID").isNotNull()).select("Sale_ID", "Batch_Date").distinct().collect():
        days.setdefault(r[0], set()).add(r[1])
    assert set(resent) == {k for k, v in days.items() if len(v) >= 2}
    by_vendor = retail.usd_by_vendor_day(spark, odd)
    assert by_vendor.agg(F.sum("report_rows")).first()[0] == report.count()
    running = retail.vendor_running_usd(spark, odd)
    last = running.groupBy("Vendor_ID").agg(F.max_by("running_usd", "Batch_Date").alias("r"),
                                            F.sum("day_usd").alias("s"))
    for r in last.collect():
        assert r["r"] == pytest.approx(r["s"])


def test_approximate_counts_and_quantiles_within_bounds(spark, sf001):
    lines = _lines(spark, sf001)
    exact = {r[0]: r[1] for r in lines.groupBy("Batch_Date").agg(F.countDistinct("Sale_ID")).collect()}
    for r in retail.distinct_sales_approx(spark, sf001).collect():
        assert abs(r["distinct_sales"] - exact[r["Batch_Date"]]) <= 0.05 * exact[r["Batch_Date"]]
    report = retail.daily_run(spark, sf001).filter(F.col("Sale_Amount_USD").isNotNull())
    values = {}
    for r in report.select("Vendor_Add_Country", "Sale_Amount_USD").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in retail.usd_quantiles_approx(spark, sf001).collect():
        v = sorted(values[r["Vendor_Add_Country"]])
        assert r["rows"] == len(v)
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            target = q * len(v)
            lo = sum(1 for x in v if x < got)
            hi = sum(1 for x in v if x <= got)
            assert lo - 0.01 * len(v) <= target <= hi + 0.01 * len(v)


def test_release_curve_is_a_probability_curve(spark, sf001):
    curve = retail.release_likelihood(spark, sf001).orderBy("Hold_Reason", "within_days").collect()
    assert curve
    by_reason = {}
    for r in curve:
        by_reason.setdefault(r["Hold_Reason"], []).append(r)
    for rows in by_reason.values():
        probs = [r["probability"] for r in rows]
        assert all(0.0 <= p <= 1.0 for p in probs)
        assert probs == sorted(probs)
        assert [r["released"] for r in rows] == sorted(r["released"] for r in rows)


def test_hold_aging_counts_the_backlog(spark, odd):
    _, final, _, _, _ = _brute(spark, odd)
    last = max(r[0] for r in _lines(spark, odd).select("Batch_Date").distinct().collect())
    want = Counter()
    ids = {}
    for key, n in final.items():
        age = (last - key[-1]).days
        bucket = "0-1" if age <= 1 else "2-7" if age <= 7 else "8-30" if age <= 30 else "31-60" if age <= 60 else "over 60"
        want[(key[-2], bucket)] += n
        if key[0] is not None:
            ids.setdefault((key[-2], bucket), set()).add(key[0])
    got = {(r[0], r[1]): (r[2], r[3]) for r in retail.hold_aging(spark, odd).collect()}
    assert got == {k: (v, len(ids.get(k, ()))) for k, v in want.items()}


def test_sql_over_named_frames(spark, sf0001):
    from lakeshore.sources.sql import sql_over_views
    lines = _lines(spark, sf0001)
    by_sql = sql_over_views(spark, "SELECT Batch_Date, count(*) AS n FROM {lines} GROUP BY Batch_Date",
                            lines=lines)
    by_api = lines.groupBy("Batch_Date").count()
    assert sorted(map(tuple, by_sql.collect())) == sorted(map(tuple, by_api.collect()))


def test_release_curve_matches_kaplan_meier_by_hand(spark, odd):
    import math
    rows = [r.asDict() for r in _lines(spark, odd).drop("Source_File").collect()]
    written = []
    _, _, _, released, _ = brute_hold.replay(rows, written=written)
    last = max(r["Batch_Date"] for r in rows)
    first_held = {}
    for sid, reason, day in written:
        if sid is not None and (sid not in first_held or (day, reason) < first_held[sid]):
            first_held[sid] = (day, reason)
    first_release = {}
    for sid, day in released:
        first_release[sid] = min(first_release.get(sid, day), day)
    episodes = {}
    for sid, (held_on, reason) in first_held.items():
        end = first_release.get(sid)
        episodes.setdefault(reason, []).append((((end or last) - held_on).days, end is not None))
    got = {(r["Hold_Reason"], r["within_days"]): r for r in retail.release_likelihood(spark, odd).collect()}
    for reason, eps in episodes.items():
        for h in (1, 2, 3, 7, 14, 30, 60, 90):
            surv = 1.0
            for t in sorted({t for t, _ in eps if t <= h}):
                at_risk = sum(1 for u, _ in eps if u >= t)
                events = sum(1 for u, e in eps if u == t and e)
                surv *= 1 - events / at_risk
            r = got[(reason, h)]
            assert r["probability"] == pytest.approx(1 - surv, abs=1e-9)
            assert r["released"] == sum(1 for u, e in eps if e and u <= h)
            assert r["episodes"] == len(eps)
            assert r["at_risk"] == sum(1 for u, e in eps if u >= h or (e and u < h))


def test_late_dump_runs_later_days_again(spark, sf0001, workdir):
    # Made-up sale: held by the dump that lands late, completed by the next day's.
    ts = dt.datetime(2026, 1, 1)
    late = [("S1", "P1", None, "V1", ts, 1.0, "USD", "SalesDump_01012026")]
    later = [("S1", "P1", 4, None, ts, 1.0, "USD", "SalesDump_02012026")]
    lookups = retail._lookups(spark, sf0001)
    dumps, out = os.path.join(workdir, "in"), os.path.join(workdir, "out")
    for rows, days in ((later, [2]), (late, [1, 2]), ([], [])):
        if rows:
            delimited.write_dumps_by_day(spark.createDataFrame(rows, H.LANDING_DDL + ", Source_File STRING"), dumps,
                                         "Source_File")
        ran = retail.run_retail_days(spark, dumps, out, *lookups)
        assert [r["day"].day for r in ran] == days
    valid = retail.read_daily_outputs(spark, out, retail.VALID_PREFIX, H.LANDING_DDL).collect()
    assert [(r.Sale_ID, r.Quantity_Sold, r.Vendor_ID, r.Batch_Date.day) for r in valid] == [("S1", 4, "V1", 2)]


def test_restatement_of_a_late_dump_against_the_loop(spark):
    # Made-up lines of three sales over four days; the second day's dump lands last.
    pick, days = random.Random(4), [dt.date(2026, 1, d) for d in range(1, 5)]
    rows = [{"Sale_ID": pick.choice(["a", "b", "+a", None]), "Product_ID": "p", "Quantity_Sold": pick.choice([None, 1]),
             "Vendor_ID": pick.choice([None, "v"]), "Sale_Date": None, "Sale_Amount": pick.choice([1.5, None]), "Sale_Currency": "usd",
             "Batch_Date": day} for day in days for _ in range(6)]
    lines = spark.createDataFrame([tuple(r[c] for c in (*H.SALE_COLUMNS, "Batch_Date")) for r in rows], H.LANDING_DDL + ", Batch_Date date")
    exact = lambda rows: Counter({tuple(map(repr, row)): n for row, n in rows.items()})
    after, before = (exact(brute_hold.replay([r for r in rows if keep(r)])[0])
                     for keep in (lambda r: True, lambda r: r["Batch_Date"] != days[1]))
    found = Counter((*map(repr, row[:-1]), row[-1]) for row in H.late_dump_restatement(lines, days[1]).collect())
    expected = Counter({(*row, "added"): n for row, n in (after - before).items()})
    expected.update({(*row, "withdrawn"): n for row, n in (before - after).items()})
    assert expected and found == expected
    assert H.late_dump_restatement(lines, dt.date(2026, 2, 1)).count() == 0
