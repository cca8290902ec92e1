"""Comparison of a Spark result with a DuckDB statement of the same query over the same tables."""

from __future__ import annotations

import datetime as _dt
import math
import os

import pandas as pd

RAW_TABLES = ("position_records", "position_responses", "trip_log_raw", "trip_periods", "pilot_positions", "pilot_trip_log",
              "line_routes")


def duckdb_result(sql: str, root: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with the raw tables of ``root`` registered as views (UTC session)."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.12g}")
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.to_pydatetime()
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, _dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def _as_date(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v[:10]
    return v.isoformat()[:10] if hasattr(v, "isoformat") else v


def normalized_rows(rows, columns, date_columns=()) -> list[tuple]:
    """Rows as sorted tuples of comparable values (floats rounded, times as UTC text)."""
    out = []
    for r in rows:
        out.append(tuple(_as_date(_norm(r[c])) if c in date_columns else _norm(r[c]) for c in columns))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_rows(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def compare(spark_df, sql: str, root: str) -> tuple[bool, str]:
    """Whether the Spark result equals the DuckDB result as a multiset of rows (same columns)."""
    cols = spark_df.columns
    expected = duckdb_result(sql, root)
    if list(expected.columns) != cols:
        return False, f"columns differ: spark {cols} vs sql {list(expected.columns)}"
    from pyspark.sql.types import DateType

    dates = {f.name for f in spark_df.schema.fields if isinstance(f.dataType, DateType)}
    got = normalized_rows(spark_rows(spark_df), cols, dates)
    exp = normalized_rows(expected.astype(object).where(expected.notna(), None).to_dict("records"), cols, dates)
    if len(got) != len(exp):
        return False, f"row counts differ: spark {len(got)} vs sql {len(exp)}"
    for a, b in zip(got, exp):
        if a != b:
            return False, f"first difference: spark {a} vs sql {b}"
    return True, "equal"
