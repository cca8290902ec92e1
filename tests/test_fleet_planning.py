"""Vehicle blocks, demand segments, feed alerts and the operations report; all rows are made up here."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from transitlake.operators import  trips

DAY = dt.datetime(2024, 3, 4)


def _cheapest(weeks):
    """Best first weeks by trying every division."""
    n = len(weeks)
    penalty = 3 * math.log(n) * sum((b - a) ** 2 for a, b in zip(weeks, weeks[1:])) / (n - 1) / 2

    def cost(starts):
        parts = [weeks[a:b] for a, b in zip(starts, [*starts[1:], n])]
        return round(sum(sum((x - sum(p) / len(p)) ** 2 for x in p) + penalty for p in parts), 6), len(starts), starts

    return min(cost([0, *rest]) for size in range(n) for rest in itertools.combinations(range(1, n), size))[2]


def test_operations_report_divides_sums(spark):
    rows = [("L", DAY, 10_000, 40, "08:00", "08:30", "N"), ("L", DAY, 20_000, None, "23:50", "00:20", "S"), ("L", DAY, 30_000, -1, "10:00", "10:00", "s"),
            ("L", DAY, 0, 99, "08:00", "08:30", "S"), ("M", DAY, 5_000, None, None, "08:30", None)]
    log = spark.createDataFrame(rows, "linha string, viagem timestamp_ntz, extensao int, total_usuarios int, saida string, chegada string, falha_mecanica string")
    assert sorted(map(tuple, trips.monthly_operations(log).collect())) == [
        (dt.date(2024, 3, 1), "L", 3, 60.0, 40, 4.0, 30.0, 60.0), (dt.date(2024, 3, 1), "M", 1, 5.0, None, None, None, None)]
