"""Raw to clean: decode packed positions and repair the types of the trip log.

Both jobs are a single projection (one row out for each row in, no shuffle),
so Catalyst fuses them into the scan's whole-stage code.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions import lenient_int, parse_compact_timestamp, parse_dmy, parse_dmy_hm, plain_number
from transitlake.schemas import (
    PACKED_COLUMNS,
    POSITION_LAYOUT,
    SPEED_LIMIT_KMH,
    SPEED_SCALE,
    SPEED_TENTHS_LIMIT,
    TRIP_COLUMNS,
    TRIP_INT_COLUMNS,
    TRIP_RAW_HEADERS,
    TRIP_TRAILING_FIELD,
)

POSITION_COLUMNS = ("linha", "timestamp", "lat", "lon", "veiculo", "velocidade_kmh")


def require_width(df: DataFrame, n: int = 3) -> DataFrame:
    """Fail early when a raw position table has fewer than ``n`` columns (no job is started)."""
    width = len(df.columns)
    if width < n:
        raise ValueError(f"raw position table has {width} columns; at least {n} packed columns are needed")
    return df


def join_coordinate(whole: Column, fraction: Column) -> Column:
    """Rebuild a coordinate from its integer part and fraction digits, joined as text.

    Joining as text keeps the sign and the leading zeros of the fraction; a
    missing part is skipped (``-19`` alone gives -19.0), both missing give NULL.
    """
    return plain_number(F.concat_ws(".", whole, fraction))


def normalize_speed(raw: Column, limit: int = SPEED_LIMIT_KMH, tenths_limit: int = SPEED_TENTHS_LIMIT,
                    scale: int = SPEED_SCALE) -> Column:
    """Raw speed reading to km/h: 0..limit as is, limit+1..tenths_limit divided by ``scale``, else NULL."""
    return (
        F.when(raw.between(0, limit), raw.cast("double"))
        .when(raw.between(limit + 1, tenths_limit), raw.cast("double") / F.lit(float(scale)))
    )


def unpack_tokens(df: DataFrame, packed: Sequence[str] = PACKED_COLUMNS) -> dict[str, Column]:
    """Token expressions of the packed position strings; a missing token is NULL."""
    splits = [F.split(F.col(name), ";", -1) for name in packed]
    return {field: F.get(splits[col], idx) for field, (col, idx) in POSITION_LAYOUT.items()}


def position_expressions(df: DataFrame, packed: Sequence[str] = PACKED_COLUMNS) -> dict[str, Column]:
    """The six typed position fields as column expressions over the raw packed columns."""
    missing = [c for c in packed if c not in df.columns]
    if missing:
        raise ValueError(f"packed position columns not found: {missing}")
    t = unpack_tokens(df, packed)
    return {
        "linha": t["linha"],
        "timestamp": parse_compact_timestamp(t["timestamp"]),
        "lat": join_coordinate(t["lat_whole"], t["lat_fraction"]),
        "lon": join_coordinate(t["lon_whole"], t["lon_fraction"]),
        "veiculo": t["veiculo"],
        "velocidade_kmh": normalize_speed(lenient_int(t["speed_raw"])),
    }


def bind_packed(raw: DataFrame, packed: Sequence[str] | None) -> tuple[str, ...]:
    """Names of the three packed columns: those given, or the first three columns of the table."""
    require_width(raw, 3 if packed is None else len(packed))
    return tuple(raw.columns[:3]) if packed is None else tuple(packed)


def clean_positions(raw: DataFrame, packed: Sequence[str] | None = PACKED_COLUMNS, keep: Iterable[str] = ()) -> DataFrame:
    """Decode packed raw position records into typed reports, one row out per row in.

    ``packed`` names the three packed columns; ``None`` binds the first three
    columns of the table, whatever their names.  ``keep`` names raw columns
    (such as ``snapshot_id``) carried in front of the six clean columns.
    Repeated rows stay repeated.
    """
    packed = bind_packed(raw, packed)
    exprs = position_expressions(raw, packed)
    return raw.select(*[F.col(k) for k in keep], *[exprs[n].alias(n) for n in POSITION_COLUMNS])


def decoded_once(clean: DataFrame, *columns: str) -> DataFrame:
    """The same reports, all columns or those named, ready for filters: each row's text is decoded only once.

    Spark moves a filter below the projection that it reads from, where every condition decodes the text
    again.  It moves none below a generator, so the decoded row passes through one that returns just this row.
    """
    return clean.select(F.inline(F.array(F.struct(*(columns or clean.columns)))))


def normalize_trip_headers(raw: DataFrame) -> DataFrame:
    """Map published upper-case headers to snake case and drop blank or trailing columns.

    Names already in snake case pass unchanged; unknown names stay as they are.
    """
    renames = {c: TRIP_RAW_HEADERS[c] for c in raw.columns if c in TRIP_RAW_HEADERS}
    df = raw.withColumnsRenamed(renames) if renames else raw
    drop = [c for c in df.columns if c.strip() == "" or c == TRIP_TRAILING_FIELD]
    return df.drop(*drop) if drop else df


def clean_trips(raw: DataFrame) -> DataFrame:
    """Repair the types of the raw trip log, one row out per row in, unknown columns kept.

    Ten counters and codes become INT (truncating a fraction, NULL for junk or
    overflow), ``viagem`` a midnight TIMESTAMP_NTZ from strict ``dd/MM/yyyy``,
    ``data_fechamento`` a TIMESTAMP_NTZ from strict ``dd/MM/yyyy HH:mm``.
    Each repair applies only to a column that is present.
    """
    df = normalize_trip_headers(raw)
    present = set(df.columns)
    repaired: dict[str, Column] = {}
    for name in TRIP_INT_COLUMNS:
        if name in present:
            repaired[name] = lenient_int(F.col(name))
    if "viagem" in present:
        repaired["viagem"] = parse_dmy(F.col("viagem"))
    if "data_fechamento" in present:
        repaired["data_fechamento"] = parse_dmy_hm(F.col("data_fechamento"))
    return df.select(*[(repaired[c].alias(c) if c in repaired else F.col(c)) for c in df.columns])


def dedupe_trips(clean: DataFrame) -> DataFrame:
    """Remove exact duplicate trips, ignoring the period file they came from.

    Duplicates collapse in the map-side partial aggregate before the shuffle,
    so a trip repeated many times costs one shuffled row per task.
    """
    cols = [c for c in clean.columns if c != "period"]
    return clean.select(*cols).distinct()


def dedupe_positions(raw: DataFrame) -> DataFrame:
    """One row per (snapshot_id, record_id): repeats from overlapping pages of one snapshot are identical."""
    """One row per record of a snapshot: repeats from overlapping pages are identical in all columns."""
    return raw.distinct()


def trip_columns_present(df: DataFrame) -> list[str]:
    """The named trip columns found in ``df``, in file order."""
    return [c for c in TRIP_COLUMNS if c in df.columns]
