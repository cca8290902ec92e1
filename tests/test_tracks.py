"""The (vehicle, day) helpers equal plain per-vehicle windows on rows spread over many days."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from transitlake.operators import tracks


def _rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    start = dt.datetime(2024, 12, 1)
    rows = []
    for _ in range(n):
        # One vehicle holds most rows; days are skipped and times repeat.
        v = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", "c"])
        day = rng.choice([0, 1, 2, 5, 9])
        ts = start + dt.timedelta(days=day, minutes=rng.choice([0, 1, 30, 600, 1439, rng.randrange(1440)]))
        rows.append((v, ts, rng.random() < 0.3))
    return rows


def test_previous_report_and_running_count_match_plain_windows(spark):
    for seed in (1, 2, 3):
        df = spark.createDataFrame(_rows(seed), "veiculo string, timestamp timestamp_ntz, flag boolean").distinct()
        got = tracks.previous_report(df, "veiculo", ["timestamp", "flag"], ["timestamp", "flag"]).drop(tracks.BUCKET)
        w = Window.partitionBy("veiculo").orderBy("timestamp", "flag")
        want = df.withColumns({"prev_timestamp": F.lag("timestamp").over(w), "prev_flag": F.lag("flag").over(w)})
        assert sorted(map(tuple, got.select(*want.columns).collect()), key=str) == sorted(
            map(tuple, want.collect()), key=str)

        counted = tracks.running_count(df, "veiculo", ["timestamp", "flag"], "flag", "k").drop(tracks.BUCKET)
        running = F.sum(F.col("flag").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0))
        want = df.withColumn("k", running)
        assert sorted(map(tuple, counted.select(*want.columns).collect()), key=str) == sorted(
            map(tuple, want.collect()), key=str)
