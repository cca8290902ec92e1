"""Answers and times that look right at first sight; all texts are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from transitlake.functions import parse_compact_timestamp, strict_clock
from transitlake.plans import tables
from transitlake.sources.responses import land_records, parse_envelopes

GOOD = '{"success": true, "result": {"records": [{"_id": "2", "c1": "a", "c2": null}]}}'


def test_times_are_exact(spark):
    rows = spark.createDataFrame([("20241201101060", "08:00\n"), ("20241201101059\n", "24:00"), ("20241201101059", "08:00")], "t string, c string")
    got = rows.select(parse_compact_timestamp("t"), strict_clock("c")).collect()
    assert [tuple(r) for r in got] == [(None, False), (None, False), (dt.datetime(2024, 12, 1, 10, 10, 59), True)]


@pytest.mark.parametrize("body, reason", [
    (GOOD, None), ('{"success": true, "result": []}', None), (GOOD + " trailing", "invalid_json"), (GOOD + GOOD, "invalid_json"),
    (GOOD + "," + GOOD, "invalid_json"), ("[]", "invalid_json"), ("", "invalid_json"), ('{"success": "true"}', "success_not_true"),
    ('{"success": 1}', "success_not_true"), ("{}", "success_not_true"),
])
def test_answers_are_checked_whole(spark, body, reason):
    row = spark.createDataFrame([(1, 200, body)], "response_id long, http_status int, body string").withColumn("fetched_at", F.current_timestamp())
    checked = parse_envelopes(row)
    assert checked.first().reason == reason
    if body == GOOD:
        assert [(r.record_id, r.c1, r.c2) for r in land_records(checked).collect()] == [(2, "a", None)]


def test_stopped_commit_keeps_the_last_record(spark, scratch_dir):
    root = f"{scratch_dir}/commits"
    tables.write_pointer(spark, root, {"version": "a"})
    path, fs = tables._fs(spark, f"{root}/_writing-stopped")
    fs.create(path, False).close()
    assert tables.read_pointer(spark, root) == {"version": "a"}
    tables.write_pointer(spark, root, {"version": "b"})
    assert tables.read_pointer(spark, root) == {"version": "b"}
