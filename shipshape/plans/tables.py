"""The passenger tables: names, declared schemas and the column groups jobs work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipshape.sources.tables import nan_to_null

MANIFEST_SCHEMA = (
    "PassengerId bigint, Survived bigint, Pclass bigint, Name string, Sex string, Age double, "
    "SibSp bigint, Parch bigint, Ticket string, Fare double, Cabin string, Embarked string, "
    "Barco string, loaded_at timestamp"
)
MANIFEST_TEXT_SCHEMA = (
    "PassengerId string, Survived string, Pclass string, Name string, Sex string, Age string, "
    "SibSp string, Parch string, Ticket string, Fare string, Cabin string, Embarked string"
)
SHIP_WEATHER_SCHEMA = (
    "Ship_ID bigint, Nombre_Barco string, Fecha_Salida string, Tripulantes bigint, "
    "Clima string, TemperaturaMedia double"
)

# The eight columns the analysis works on, in table order.
ANALYSIS_COLUMNS = ["Survived", "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked"]
# Numeric columns filled with their median, and categorical ones filled with their mode.
NUMERIC_COLUMNS = ["Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]
CATEGORICAL_COLUMNS = ["Sex", "Embarked"]
# Columns clipped to their interquartile fences.
OUTLIER_COLUMNS = ["Age", "Fare"]
# The exported table's columns, in order.
EXPORT_COLUMNS = [
    "Survived", "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked",
    "AgeGroup", "Barco", "Clima", "TemperaturaMedia",
]


def _read(spark: SparkSession, directory: str, name: str, schema: str) -> DataFrame:
    return nan_to_null(spark.read.schema(schema).parquet(f"{directory.rstrip('/')}/{name}.parquet"))


def manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Passenger records as received, one row per delivery (exact copies included)."""
    return _read(spark, directory, "manifest", MANIFEST_SCHEMA)


def manifest_text(spark: SparkSession, directory: str) -> DataFrame:
    """The model job's passenger file with every field still text."""
    return spark.read.schema(MANIFEST_TEXT_SCHEMA).parquet(
        f"{directory.rstrip('/')}/manifest_csv.parquet"
    )


def ship_weather(spark: SparkSession, directory: str) -> DataFrame:
    """Departure weather by ship name."""
    return _read(spark, directory, "ship_weather", SHIP_WEATHER_SCHEMA)
