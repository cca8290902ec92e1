"""Where jobs write, and how tables are replaced.

Output locations come from the session, never from a machine-local folder:

* ``transitlake.warehouse`` (session conf), if set, is the root of every table
  the jobs write;
* otherwise the session's ``spark.sql.warehouse.dir`` is used, which on a
  cluster names shared storage.

Lineage is cut with ``DataFrame.checkpoint()`` into ``spark.checkpoint.dir``
(read from the session).  Only when the session has none (a local test
session) is one set, under the warehouse root.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "transitlake.warehouse"


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for tables written by the jobs."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        conf = spark.sparkContext.getConf()
        if not conf.contains("spark.sql.warehouse.dir") and not conf.get("spark.master", "local").startswith("local"):
            raise ValueError(f"set {WAREHOUSE_CONF} or spark.sql.warehouse.dir to a folder that the whole cluster shares")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def workspace(spark: SparkSession, input_root: str) -> str:
    """Output folder for one input dataset: distinct inputs never overwrite each other's tables."""
    base = os.path.basename(input_root.rstrip("/")) or "input"
    slug = re.sub(r"[^A-Za-z0-9_.-]", "_", base)
    digest = hashlib.sha1(input_root.rstrip("/").encode()).hexdigest()[:10]
    return f"{warehouse_root(spark)}/transitlake/{slug}-{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the warehouse only when the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_root(spark)}/transitlake/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def scratch_table(df: DataFrame, name: str) -> DataFrame:
    """Store an intermediate result in the checkpoint folder and read it back.

    This cuts lineage like ``checkpoint()``, so lost executors cost no earlier work, but keeps the
    rows compressed and lets later steps read only the columns that they need.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None, mode: str = "overwrite") -> None:
    """Replace (or append to) a table at ``path``; schema is replaced with the data."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer = writer.option("compression", "snappy")
    writer.save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Scan the current contents of a stored table."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the table file system (Hadoop API, works for HDFS, S3A or local)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def write_by_date(df: DataFrame, path: str, day_col: str = "dia", replace_all: bool = False, gather: bool = True) -> None:
    """Write ``df`` partitioned by ``day_col``, replacing only the days present in ``df``.

    Rows are grouped by day before writing, so a day gets few files; a day too
    large for one task is split over several.  Untouched days keep their files.
    ``replace_all`` replaces the whole table instead.  Without ``gather`` every task writes its own
    files, which saves a shuffle where a task holds few days.
    """
    writer = (df.hint("rebalance", day_col) if gather else df).write.mode("overwrite").partitionBy(day_col)
    if not replace_all:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
