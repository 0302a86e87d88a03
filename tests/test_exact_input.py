"""Inputs that must be read exactly; the rows are made up for the tests."""

import datetime as dt

import pytest

from lakeshore.functions import payloads
from lakeshore.sources import delimited


@pytest.mark.parametrize("body, usable", [
    ('{"sessions": []}', True), ('{"sessions": []} trailing', False), ('{"sessions": []}{"sessions": []}', False),
    ('{"sessions": []}]', False), ('{"sessions": [', False), ("<html>", False), ('{"sessions": []}, 1', False)])
def test_only_one_json_object_is_usable(spark, body, usable):
    row = spark.createDataFrame([("sessions", 200, body)], "api string, http_status int, body string")
    assert payloads.with_usable(row).first()["usable"] == usable


def test_dumps_keep_awkward_text_and_are_replaced(spark, workdir):
    texts = ["", None, " ", '"', '""', "a|b", "two\nlines", "back\\slash", 'say "hi"|then\ngo', "\\", "#", "\ttab", "a\rb", "a\r\nb", "\r", "end\r"]
    rows = [("Dump_01012026" if i % 2 else "Dump_02012026", i, text, text) for i, text in enumerate(texts)]
    lines = spark.createDataFrame(rows, "name string, place int, first string, last string")
    for _ in range(2):
        delimited.write_dumps_by_day(lines, f"{workdir}/dumps", "name")
        found = delimited.read_dumps(spark, f"{workdir}/dumps", "Dump", "place int, first string, last string", "name")
        assert sorted(map(tuple, found.select("name", "place", "first", "last").collect()), key=lambda r: r[1]) == rows


def test_labels_of_a_day_and_the_day_before():
    assert delimited.batch_labels(dt.date(2026, 1, 1)) == ("01012026", "31122025")
