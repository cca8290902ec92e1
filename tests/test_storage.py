"""Tables written by day."""

import os

from transitlake.storage import write_by_date


def _files(path: str) -> dict[str, set[str]]:
    return {day: set(os.listdir(f"{path}/{day}")) for day in os.listdir(path) if day.startswith("dia=")}


def test_untouched_days_keep_their_files(spark, scratch_dir):
    path = f"{scratch_dir}/by_date"
    rows = spark.range(90).selectExpr("id", "date_add(date'2024-01-01', cast(id % 3 as int)) AS dia")
    write_by_date(rows, path)
    before = _files(path)
    write_by_date(rows.where("dia = '2024-01-02' AND id < 10"), path)
    after = _files(path)
    assert {day for day in before if before[day] != after[day]} == {"dia=2024-01-02"}
    counts = {str(r.dia): r["count"] for r in spark.read.parquet(path).groupBy("dia").count().collect()}
    assert counts == {"2024-01-01": 30, "2024-01-02": 3, "2024-01-03": 30}
