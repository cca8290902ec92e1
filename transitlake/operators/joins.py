"""Join helpers: broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType

# Largest table broadcast on the strength of a check, in bytes.
BROADCAST_MAX_BYTES = 8 << 20


def _width(name: str, kind: DataType) -> Column:
    """Rough bytes of a value: its length if it has one, and 8 for the rest."""
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(name), F.lit(0)) + 8
    if kind.typeName() in ("array", "map", "struct"):
        return F.coalesce(F.octet_length(F.to_json(F.struct(name))), F.lit(0)) + 8
    return F.lit(8)


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_bytes``, else leave it to the planner.

    A row takes 8 bytes at least, so the check never reads more rows than could fit; above the
    bound the join stays a shuffle join (with adaptive skew handling).
    """
    widths = [_width(f.name, f.dataType) for f in df.schema.fields]
    rows = df.limit(max_bytes // (8 * len(widths)) + 1)
    size = rows.agg(F.sum(sum(widths[1:], widths[0]))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
