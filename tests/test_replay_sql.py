"""Property test: the recursive replay SQL against the day-by-day loop, in DuckDB only."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

import brute_hold
from lakeshore.plans import retail
from oracle import duck_rows

DAYS = [dt.date(2026, 1, d) for d in (1, 2, 3, 5, 8, 9)]
TS = dt.datetime(2026, 1, 1, 8, 30, tzinfo=dt.timezone.utc)

line = st.tuples(
    st.one_of(st.none(), st.sampled_from(["a", "b", "c"])),
    st.one_of(st.none(), st.integers(-1, 2)),
    st.one_of(st.none(), st.sampled_from(["v1", "v2"])),
    st.sampled_from(DAYS),
)


def _write(rows):
    folder = tempfile.mkdtemp(prefix="lakeshore-sql-")
    table = pa.table({
        "Sale_ID": pa.array([r[0] for r in rows], pa.string()),
        "Product_ID": pa.array(["p"] * len(rows), pa.string()),
        "Quantity_Sold": pa.array([r[1] for r in rows], pa.int32()),
        "Vendor_ID": pa.array([r[2] for r in rows], pa.string()),
        "Sale_Date": pa.array([TS] * len(rows), pa.timestamp("us", tz="UTC")),
        "Sale_Amount": pa.array([float(i) for i in range(len(rows))], pa.float64()),
        "Sale_Currency": pa.array(["USD"] * len(rows), pa.string()),
        "Source_File": pa.array([r[3].strftime("SalesDump_%d%m%Y") for r in rows], pa.string()),
    })
    pq.write_table(table, os.path.join(folder, "sales_landing.parquet"))
    return folder


@settings(max_examples=120, deadline=None)
@given(st.lists(line, min_size=1, max_size=16))
def test_replay_sql_matches_loop(rows):
    folder = _write(rows)
    lines = [dict(zip(brute_hold.SALE + ("Batch_Date",), (s, "p", q, v, TS, float(i), "USD", d)))
             for i, (s, q, v, d) in enumerate(rows)]
    norm = lambda r: tuple(x.astimezone(dt.timezone.utc) if isinstance(x, dt.datetime) else x for x in r)
    for null_aware in (False, True):
        want_valid, want_hold, _, _, _ = brute_hold.replay(lines, null_aware=null_aware)
        if not null_aware:
            _, got = duck_rows(folder, retail.VALID_BY_DAY_SQL)
            assert Counter(map(norm, got)) == want_valid
            _, got = duck_rows(folder, retail.HOLD_BACKLOG_SQL)
            assert Counter(map(norm, got)) == want_hold
        else:
            _, got = duck_rows(folder, retail.NULL_AWARE_BACKLOG_SQL)
            assert Counter(map(norm, got)) == Counter(k[:-1] for k in want_hold.elements())
