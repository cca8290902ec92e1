"""Streams over landed files end equal to the batch jobs, across restarts and late data."""

import datetime as dt
import os

import pytest
from transitlake.plans.tables import read_pointer
from transitlake.streaming import rollups

UTC = dt.timezone.utc
SCHEMA = "snapshot_id long, record_id long, fetched_at timestamp, c1 string, c2 string, c3 string, c4 string"


def _snapshot(spark, sid, day, rows):
    fetched = dt.datetime(2024, 12, day, 23, 0, tzinfo=UTC)
    data = [(sid, i + 1, fetched, c1, c2, c3, None) for i, (c1, c2, c3) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


def _batches(spark):
    # Position records are made up for the test; the third snapshot carries a
    # late report for 1 December, a repeat, a NULL time and an empty vehicle.
    return [
        _snapshot(spark, 1, 1, [("105;20241201081500;-19", "950163;-43", "971882;30193;0;636"),
                                ("105;20241201081600;-19", "950263;-43", "971882;30194;0;10")]),
        _snapshot(spark, 2, 2, [("205;20241202090000;-19", "92;-43", "94;40001;0;0"),
                                ("205;n/a;-19", "950163;-43", "971882;40001;0;12.7")]),
        _snapshot(spark, 3, 3, [("105;20241201230000;-19", "950163;-43", "971882;30195;0;5"),
                                ("105;20241201230000;-19", "950163;-43", "971882;30195;0;5"),
                                ("205;20241203000000;-19", "950163;-43", "971882;;0;-1"),
                                ("105;20241130235900;-19", "950163;-43", "971882;30193;0;1")]),
    ]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(x is None, str(x)) for x in t])


AGGREGATES = {
    "active": (rollups.active_partial, rollups.active_final),
    "grid": (rollups.grid_partial, rollups.grid_final),
    "sliding": (rollups.sliding_partial, rollups.sliding_final),
}


def test_grid_batches_are_stored_without_a_shuffle(spark, capsys):
    rollups.grid_partial(_batches(spark)[2]).explain()
    assert "Exchange" not in capsys.readouterr().out
