from collections import Counter

import pytest

from lakeshore.plans import retail
from lakeshore.sources.tables import read_table
from oracle import assert_same, rows_of


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_ledger_matches_reference_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(retail.sales_ledger(spark, tables), tables, retail.SALES_LEDGER_SQL)


def test_days_in_any_order_and_again(spark, odd, workdir):
    valid = retail.valid_by_day(spark, odd).cache()
    lookups = [read_table(spark, odd, name) for name in ("products", "usd_rates", "vendor_directory")]
    early = "Batch_Date < '2026-02-10'"
    for days in (f"not {early}", early, f"not {early}"):
        found = retail.update_sales_ledger(valid.where(days), *lookups, workdir)
    assert Counter(rows_of(found)) == Counter(rows_of(retail.sales_ledger(spark, odd)))
    assert spark.read.parquet(f"{workdir}/without_id").count() == valid.where("Sale_ID is null").count()
