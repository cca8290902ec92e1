"""Layouts and column lists of the transit tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Position of each field inside the three packed position strings, as
# (packed column index, token index), tokens counted from 0.
POSITION_LAYOUT = {
    "linha": (0, 0),
    "timestamp": (0, 1),
    "lat_whole": (0, 2),
    "lat_fraction": (1, 0),
    "lon_whole": (1, 1),
    "lon_fraction": (2, 0),
    "veiculo": (2, 1),
    "speed_raw": (2, 3),
}

PACKED_COLUMNS = ("c1", "c2", "c3")

# Speed bands of the raw feed: whole km/h up to 150, tenths of km/h above it up to 1500.
SPEED_LIMIT_KMH = 150
SPEED_TENTHS_LIMIT = 1500
SPEED_SCALE = 10

CLEAN_POSITIONS_SCHEMA = StructType(
    [
        StructField("linha", StringType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("veiculo", StringType()),
        StructField("velocidade_kmh", DoubleType()),
    ]
)

# The twenty named trip-log columns, in file order.
TRIP_COLUMNS = (
    "viagem",
    "linha",
    "sublinha",
    "pc",
    "concessionaria",
    "saida",
    "veiculo",
    "chegada",
    "catraca_saida",
    "catraca_chegada",
    "ocorrencia",
    "justificativa",
    "tipo_dia",
    "extensao",
    "falha_mecanica",
    "evento_inseguro",
    "indicador_fechamento",
    "data_fechamento",
    "total_usuarios",
    "empresa_operadora",
)

# Trip-log columns repaired to 32-bit integers.
TRIP_INT_COLUMNS = (
    "sublinha",
    "pc",
    "concessionaria",
    "veiculo",
    "catraca_saida",
    "catraca_chegada",
    "tipo_dia",
    "extensao",
    "total_usuarios",
    "empresa_operadora",
)

# Unnamed last field of the CSV files, dropped when cleaning.
TRIP_TRAILING_FIELD = "trailing_field"

# Published CSV headers: upper case, words separated by spaces, each with one
# leading space; they map to the snake-case names above.
TRIP_RAW_HEADERS = {" " + name.upper().replace("_", " "): name for name in TRIP_COLUMNS}

CLEAN_TRIP_TYPES = {
    **{name: StringType() for name in TRIP_COLUMNS},
    **{name: IntegerType() for name in TRIP_INT_COLUMNS},
    "viagem": TimestampNTZType(),
    "data_fechamento": TimestampNTZType(),
}

CLEAN_TRIPS_SCHEMA = StructType(
    [StructField(name, CLEAN_TRIP_TYPES[name]) for name in TRIP_COLUMNS]
    + [StructField("period", StringType())]
)
