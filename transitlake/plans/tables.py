"""Versioned tables: write a new version folder, then switch a small pointer to it.

A reader never sees a half-written table: each write goes to its own
``v=<version>`` folder and only a completed write adds a numbered ``_CURRENT``
record; the highest number counts.  Re-running a step with the same version overwrites only that
version's folder, so a crashed attempt leaves nothing behind that readers use.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from transitlake.storage import read_table, write_table

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _records(spark: SparkSession, table_root: str, name: str) -> list[tuple[int, str]]:
    """Number and path of every committed record, the latest last."""
    pattern, fs = _fs(spark, f"{table_root}/{name}.*")
    paths = [str(status.getPath()) for status in fs.globStatus(pattern) or []]
    return sorted((int(n), path) for path in paths if (n := path.rpartition(".")[2]).isdigit())


def read_pointer(spark: SparkSession, table_root: str, name: str = POINTER) -> dict | None:
    """The latest committed version record of a table (or another named record), or None."""
    committed = _records(spark, table_root, name)
    if not committed:
        return None
    hpath, fs = _fs(spark, committed[-1][1])
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        text = reader.readLine()
    finally:
        stream.close()
    return json.loads(text)


def write_pointer(spark: SparkSession, table_root: str, record: dict, name: str = POINTER) -> None:
    """Commit a record under the next number.

    It is written to a side file and renamed when whole.  Earlier records are never touched, so a stop
    at any point leaves the last committed one in force, and of two writers only one can take a number.
    """
    tmp, fs = _fs(spark, f"{table_root}/_writing-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(json.dumps(record).encode("utf-8")))
    finally:
        out.close()
    committed = _records(spark, table_root, name)
    number = committed[-1][0] + 1 if committed else 1
    final, _ = _fs(spark, f"{table_root}/{name}.{number:012d}")
    if not fs.rename(tmp, final):
        raise RuntimeError(f"another writer committed {final} first")


def version_path(table_root: str, version: str) -> str:
    return f"{table_root}/v={version}"


def write_version(spark: SparkSession, df: DataFrame, table_root: str, version: str,
                  fmt: str = "parquet", partition_by=None, **extra) -> dict:
    """Write ``df`` as a new version, count it from storage, and commit the pointer."""
    path = version_path(table_root, version)
    write_table(df, path, fmt=fmt, partition_by=partition_by)
    rows = read_table(spark, path, fmt=fmt, schema=df.schema).count()
    record = {"version": version, "path": path, "format": fmt, "row_count": rows, **extra}
    write_pointer(spark, table_root, record)
    return record


def read_current(spark: SparkSession, table_root: str, schema=None) -> DataFrame:
    """Scan the committed version of a table."""
    record = read_pointer(spark, table_root)
    if record is None:
        raise FileNotFoundError(f"no committed version under {table_root}")
    return read_table(spark, record["path"], fmt=record.get("format", "parquet"), schema=schema)
