"""Names, constants and schemas that make up the detection data layout.

Column names and category values are Portuguese because they are the names used
in the landed exports and in the stored tables; everything else is English.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve detection columns of an export, in their usual header order.
DETECTION_COLUMNS = [
    "DataHora", "Satelite", "Pais", "Estado", "Municipio", "Bioma",
    "DiaSemChuva", "Precipitacao", "RiscoFogo", "FRP", "Latitude", "Longitude",
]
TEXT_COLUMNS = ["Satelite", "Pais", "Estado", "Municipio", "Bioma"]
# The four measures; -999 in any of them marks an erroneous reading.
MEASURES = ["DiaSemChuva", "Precipitacao", "RiscoFogo", "FRP"]
COORDINATES = ["Latitude", "Longitude"]
# Identity columns given to every landed line.
IDENTITY_COLUMNS = ["row_id", "source_file", "line_no"]

SENTINEL = -999.0
# Region that a valid detection must report, compared as exact text (precomposed ô).
COUNTRY = "Brasil"
BIOME = "Amazônia"
# Maximum distance between a repaired detection and the detection lending it values.
REPAIR_RADIUS_KM = 5.0
EARTH_RADIUS_KM = 6371.0

# Risk classes of a municipality-day by summed fire radiative power (MW).
RISK_LOW, RISK_MEDIUM, RISK_HIGH = "Baixo", "Médio", "Alto"
RISK_MEDIUM_FROM = 100.0
RISK_HIGH_FROM = 500.0
RISK_CLASSES = [RISK_LOW, RISK_MEDIUM, RISK_HIGH]

DAILY_KEYS = ["Data", "Municipio"]
ENTITY_KEY = "Municipio"

# Typed detections: identity, time, text columns, measures and position.
TYPED_COLUMNS = (
    IDENTITY_COLUMNS + ["DataHora", "Data"] + TEXT_COLUMNS + MEASURES + COORDINATES
)

DAILY_COLUMNS = [
    "Data", "Municipio", "FRP", "RiscoFogo", "DiaSemChuva", "Precipitacao",
    "Latitude", "Longitude",
]

CALENDAR_COLUMNS = ["Ano", "Mes", "Dia", "DiaAno"]
CYCLICAL_COLUMNS = ["Mes_sin", "Mes_cos", "DiaAno_sin", "DiaAno_cos"]
ROLLING_COLUMNS = [
    "RiscoFogo_media_movel_7", "Precipitacao_media_movel_7", "DiaSemChuva_media_movel_14",
    "RiscoFogo_volatilidade_7", "Precipitacao_volatilidade_7",
    "RiscoFogo_max_14", "Precipitacao_min_7",
    "Precipitacao_acumulada_7", "Precipitacao_acumulada_30",
]
# The 31 columns of the feature table, in order.
FEATURE_COLUMNS = (
    DAILY_COLUMNS + ["Categoria_Risco"] + CALENDAR_COLUMNS + CYCLICAL_COLUMNS
    + ["RiscoFogo_x_DiaSemChuva", "RiscoFogo_squared", "DiaSemChuva_squared",
       "Latitude_norm", "Longitude_norm"]
    + ROLLING_COLUMNS
)
# Extra, leakage-free columns of the model input table.
LAGGED_EXTRA_COLUMNS = ["RiscoFogo_delta_1", "Precipitacao_delta_1", "Solo_Seco", "Dias_com_Fogo_7"]
LAGGED_FEATURE_COLUMNS = FEATURE_COLUMNS + LAGGED_EXTRA_COLUMNS

# The 24-column layout of the stored feature table, in its DDL order.
STORED_COLUMNS = [
    "Ano", "Mes", "Dia", "DiaAno", "Mes_cos", "Mes_sin", "Municipio", "RiscoFogo",
    "DiaAno_sin", "DiaAno_cos", "DiaSemChuva", "Precipitacao", "Latitude_norm",
    "Longitude_norm", "RiscoFogo_max_14", "RiscoFogo_squared", "Precipitacao_min_7",
    "DiaSemChuva_squared", "RiscoFogo_x_DiaSemChuva", "RiscoFogo_media_movel_7",
    "Precipitacao_acumulada_7", "Precipitacao_acumulada_30", "DiaSemChuva_media_movel_14",
    "Precipitacao_media_movel_7",
]

# Raw landed lines: identity plus the twelve columns as text.
RAW_TEXT_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType(), False),
     T.StructField("source_file", T.StringType(), False),
     T.StructField("line_no", T.IntegerType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in DETECTION_COLUMNS]
)

# The raw detection table: text kept, measures and coordinates typed.
RAW_TABLE_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType(), True),
     T.StructField("source_file", T.StringType(), True),
     T.StructField("line_no", T.IntegerType(), True),
     T.StructField("DataHora", T.StringType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in TEXT_COLUMNS]
    + [T.StructField("DiaSemChuva", T.IntegerType(), True)]
    + [T.StructField(c, T.DoubleType(), True)
       for c in ["Precipitacao", "RiscoFogo", "FRP", "Latitude", "Longitude"]]
)

# Audit fields carried by every stored detection record.
AUDIT_COLUMNS = [
    "id", "created_at", "created_by", "updated_at", "updated_by",
    "deleted_at", "deleted_by", "is_deleted",
]
