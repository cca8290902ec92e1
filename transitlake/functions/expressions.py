"""Column -> Column building blocks.

Every function here returns a plain Spark expression, so it stays inside
whole-stage code generation and never calls back into Python.  Bad input
becomes NULL explicitly: the session may run with ANSI mode on, where a plain
``cast`` or ``to_timestamp`` of dirty text would fail the whole job.

Timestamps parsed from feed text carry no zone, so they are built as
``TIMESTAMP_NTZ`` from their digits and never pass through the session time
zone (a daylight-saving gap would otherwise shift them).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres, used for great-circle distances.
EARTH_RADIUS_M = 6_371_008.8

# Lenient integer text: optional surrounding blanks, an optional sign, digits
# and an optional fraction (at least one digit or a dot must be present).
# Group 1 is the sign and group 2 the integer digits.
_LENIENT_INT = r"^[\x00-\x20]*([+-]?)(?=[0-9.])([0-9]*)(?:\.[0-9]*)?[\x00-\x20]*\z"

# Strict layouts of the text timestamps found in the feeds.
_COMPACT_TS = r"^[0-9]{12}[0-5][0-9]\z"  # yyyyMMddHHmmss
_DMY = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"  # dd/MM/yyyy
_DMY_HM = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z"  # dd/MM/yyyy HH:mm
_CLOCK = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"  # HH:mm, 00:00 to 23:59


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digits(c: Column, start: int, length: int) -> Column:
    return F.substring(c, start, length).try_cast("int")


def lenient_int(c: Column | str) -> Column:
    """Text to INT, truncating a fraction: ``' 25 '`` is 25, ``'12.7'`` is 12, ``'.5'`` is 0.

    Anything that is not an optional sign, digits and an optional fraction
    (``'abc'``, ``'1e2'``, ``''``), and any value outside the 32-bit range,
    is NULL.  Plain integer text (the common case) is taken by ``try_cast``
    directly; only the rest goes through the pattern, where text that does not
    match is left unchanged by the replacement and then rejected by ``try_cast``.
    """
    c = _col(c)
    return F.coalesce(c.try_cast("int"), F.regexp_replace(c, _LENIENT_INT, "$10$2").try_cast("int"))


def plain_number(c: Column | str) -> Column:
    """Text to DOUBLE if it is a decimal number, with or without an exponent, else NULL.

    A cast alone also takes type suffixes, hexadecimal numbers and names such as ``5d``, ``0x1p3`` and ``NaN``.  None of
    them stays a number with an exponent behind it, while plain decimals (the common case) do and keep their value; only
    the rest goes through the pattern.
    """
    c = _col(c)
    return F.coalesce(F.concat(c, F.lit("e0")).try_cast("double"), F.when(~c.rlike("[A-DF-Za-df-z]"), c.try_cast("double")))


def parse_compact_timestamp(c: Column | str) -> Column:
    """``yyyyMMddHHmmss`` wall-clock text to TIMESTAMP_NTZ; NULL unless exactly 14 digits of a real instant.

    The parts are taken from the text read as one number: 14 bytes that make a number of 14 places are all digits, so
    only years before 1000 need the pattern.  Just the year depends on this check, since Spark would compute the text
    again for every part inside a branch.
    """
    c = _col(c)
    number = c.try_cast("long")

    def part(place: int, size: int = 100) -> Column:
        return (F.call_function("div", number, F.lit(place).cast("long")) % size).cast("int")

    plain = (F.octet_length(c) == 14) & (number >= 10**13) & (number % 100 < 60)
    return F.try_make_timestamp_ntz(
        F.when(plain | c.rlike(_COMPACT_TS), part(10**10, 10_000)), part(10**8), part(10**6), part(10**4), part(100), part(1)
    )


def parse_dmy(c: Column | str) -> Column:
    """Strict ``dd/MM/yyyy`` to midnight TIMESTAMP_NTZ; ``31/02/2024`` or ``1/2/2024`` give NULL."""
    c = _col(c)
    return F.when(
        c.rlike(_DMY),
        F.try_make_timestamp_ntz(
            _digits(c, 7, 4), _digits(c, 4, 2), _digits(c, 1, 2), F.lit(0), F.lit(0), F.lit(0)
        ),
    )


def parse_dmy_hm(c: Column | str) -> Column:
    """Strict ``dd/MM/yyyy HH:mm`` to TIMESTAMP_NTZ, else NULL."""
    c = _col(c)
    return F.when(
        c.rlike(_DMY_HM),
        F.try_make_timestamp_ntz(
            _digits(c, 7, 4), _digits(c, 4, 2), _digits(c, 1, 2),
            _digits(c, 12, 2), _digits(c, 15, 2), F.lit(0),
        ),
    )


def strict_clock(c: Column | str) -> Column:
    """True when the text is exactly ``HH:mm`` with hour 00-23 and minute 00-59."""
    c = _col(c)
    return F.coalesce(c.rlike(_CLOCK), F.lit(False))


def clock_minutes(c: Column | str) -> Column:
    """Minutes after midnight of a strict ``HH:mm`` clock text, else NULL (``24:10`` is NULL)."""
    c = _col(c)
    return F.when(
        strict_clock(c),
        F.substring(c, 1, 2).cast("int") * 60 + F.substring(c, 4, 2).cast("int"),
    )


def departure_hour(day: Column | str, clock: Column | str) -> Column:
    """Departure hour 0-23 when the trip date is known and the clock is strict ``HH:mm``; no roll-over."""
    day, clock = _col(day), _col(clock)
    return F.when(day.isNotNull() & strict_clock(clock), F.substring(clock, 1, 2).cast("int"))


def hour_start(ts: Column | str) -> Column:
    """Start of the clock hour of a TIMESTAMP_NTZ, computed without any time zone."""
    ts = _col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def month_start(ts: Column | str) -> Column:
    """First day of the month, as DATE."""
    return F.trunc(F.to_date(_col(ts)), "month")


def wall_seconds(ts: Column | str) -> Column:
    """Seconds since the epoch of a TIMESTAMP_NTZ wall clock read as UTC (BIGINT)."""
    return F.unix_timestamp(_col(ts))


def snap_to_grid(x: Column | str, cell: float = 0.01) -> Column:
    """South-west edge of the grid cell holding ``x``: ``round(floor(x / cell) * cell, 4)`` in DOUBLE.

    The arithmetic is IEEE double on purpose, so some exact edges fall in the
    cell below (``-19.92`` gives ``-19.93``), as the stored grids expect.

    Rounding a DOUBLE goes through decimal text.  For a cell of whole ten-thousandths one division gives the same number,
    as long as the product is off by less than half of the last place kept.
    """
    x = _col(x)
    steps = F.floor(x / F.lit(float(cell)))
    rounded = F.round(steps * F.lit(float(cell)), 4)
    parts = round(cell * 10_000)
    if parts / 10_000 != cell:
        return rounded
    return F.when(F.abs(x) < 1e9, steps * F.lit(float(parts)) / F.lit(10_000.0)).otherwise(rounded)


def haversine_m(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    lat1, lon1, lat2, lon2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def vehicle_number(c: Column | str) -> Column:
    """Vehicle text as the integer that it spells, NULL unless all of it is digits."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("long"))


def normal_line_code(c: Column | str) -> Column:
    """Canonical spelling of a line code: trimmed, upper case, leading zeros removed (``'000'`` is ``'0'``)."""
    t = F.upper(F.trim(_col(c)))
    stripped = F.regexp_replace(t, r"^0+", "")
    return F.when(t.isNull(), None).when((stripped == "") & (t != ""), F.lit("0")).otherwise(stripped)
