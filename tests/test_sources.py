"""Landing feed answers and period CSV files."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from transitlake.sources import responses

UTC = dt.timezone.utc


def _answer(records, success=True):
    # Feed answers are made up for the test.
    body = {"help": "made-up", "result": {"records": records}}
    if success is not None:
        body["success"] = success
    return json.dumps(body)


def test_responses_validated_and_exploded(spark):
    t = dt.datetime(2024, 12, 1, 10, 0, tzinfo=UTC)
    good = _answer([
        {"_id": 1, "c1": "105;20241201100000;-19", "c2": "950163;-43", "c3": "971882;30193;0;636"},
        {"c3": "x;1;0;2", "_id": 2, "c1": "Ação ç", "c2": None, "c4": "extra"},
    ])
    rows = [
        (1, t, 200, good),
        (2, t, 200, good),
        (3, t, 200, _answer([])),
        (4, t, 503, "<html><body>upstream timeout</body></html>"),
        (5, t, 200, _answer([{"_id": 9}], success=False)),
        (6, t, 200, _answer([{"_id": 9}], success=None)),
        (7, t, 200, good[: len(good) // 2]),
        (8, t, 200, "[1, 2]"),
    ]
    df = spark.createDataFrame(rows, "response_id long, fetched_at timestamp, http_status int, body string")
    checked = responses.parse_envelopes(df)
    landed = sorted((r.response_id, r.record_id, r.c1, r.c2, r.c3) for r in responses.land_records(checked).collect())
    assert landed == [
        (1, 1, "105;20241201100000;-19", "950163;-43", "971882;30193;0;636"),
        (1, 2, "Ação ç", None, "x;1;0;2"),
        (2, 1, "105;20241201100000;-19", "950163;-43", "971882;30193;0;636"),
        (2, 2, "Ação ç", None, "x;1;0;2"),
    ]
    reasons = {r.response_id: r.reason for r in responses.rejections(checked).collect()}
    assert reasons == {4: "http_status", 5: "success_not_true", 6: "success_not_true", 7: "invalid_json",
                       8: "invalid_json"}


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_envelope_files_fail_without_success(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "answers")
    _write(os.path.join(folder, "a.json"), _answer([{"_id": 1, "c1": "a", "c2": "b", "c3": "c"}]))
    _write(os.path.join(folder, "b.json"), _answer([]))
    assert [tuple(r) for r in responses.read_envelopes(spark, folder).collect()] == [(1, "a", "b", "c")]
    _write(os.path.join(folder, "c.json"), _answer([{"_id": 2}], success=False))
    with pytest.raises(Exception, match="success_not_true"):
        responses.read_envelopes(spark, folder).collect()


def test_odd_answers(spark):
    record = '{"_id": "2", "c1": 5, "c2": null}'
    whole = '{"result": {"records": [%s]}, "success": true}'
    bodies = {
        "trailing text": whole % record + " x", "two objects": whole % record * 2, "two in a list": whole % record + ", {}",
        "closed twice": whole % record + "]", "single quotes": "{'success': true}", "null": "null", "no text": "", "missing": None,
        "text for true": (whole % record).replace("true", '"true"'), "number for true": (whole % record).replace("true", "1"),
        "blanks around": f" \n{whole % record}\t", "element that is no record": whole % ("3, " + record), "no list": '{"success": true, "result": 5}',
    }
    rows = [(i, dt.datetime(2024, 12, 1, tzinfo=UTC), 200, body) for i, body in enumerate(bodies.values())]
    df = spark.createDataFrame(rows, "response_id long, fetched_at timestamp, http_status int, body string")
    checked = responses.parse_envelopes(df)
    reasons = {list(bodies)[r.response_id]: r.reason for r in responses.rejections(checked).collect()}
    assert reasons == dict.fromkeys(list(bodies)[:8], "invalid_json") | dict.fromkeys(list(bodies)[8:10], "success_not_true")
    landed = sorted((list(bodies)[r.response_id], r.record_id or 0, r.c1) for r in responses.land_records(checked).collect())
    assert landed == [("blanks around", 2, "5"), ("element that is no record", 0, None), ("element that is no record", 2, "5")]


def test_long_answers_land_whole(spark, scratch_dir):
    # Longer than 16 MB, the most that Spark's variant type holds, with a long text in one record.
    long = spark.range(1).select(F.concat(
        F.lit('{"success": true, "result": {"records": [{"_id": 0, "c1": "'), F.repeat(F.lit("x"), 21_000_000), F.lit('"}'),
        F.repeat(F.lit(', {"_id": 7, "c1": "105;20241201100000;-19"}'), 100_000), F.lit("]}}")).alias("value"))
    folder = os.path.join(scratch_dir, "long_answers")
    long.write.text(folder)
    landed = responses.read_envelopes(spark, os.path.join(folder, "*.txt"))
    assert [tuple(r) for r in landed.groupBy("record_id").agg(F.count("*"), F.max(F.length("c1"))).orderBy("record_id").collect()] == [
        (0, 1, 21_000_000), (7, 100_000, 22)]
