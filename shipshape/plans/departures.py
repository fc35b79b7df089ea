"""Which departure a passenger took, and which ship a misspelled name means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.functions.text import upper_key
from shipshape.operators.joins import latest_before
from shipshape.operators.likeness import closest_matches
from shipshape.plans import tables
from shipshape.plans.cleaning import unmatched_ships
from shipshape.session import materialize

SHIP_CUTOFF = 0.7


def parse_departure(text: Column) -> Column:
    """The date written as ``YYYY-MM-DD`` or ``DD/MM/YYYY``; missing if it is neither or no real date."""
    day_first = F.regexp_replace(text, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
    return F.when(day_first.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), day_first.try_cast("date"))


def match_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passenger record with one departure of its ship: the last one before the record was loaded.

    Ships whose departures are all later get the first. Passengers are not multiplied.
    """
    rows = tables.manifest(spark, data_dir).select("PassengerId", "Barco", "loaded_at")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    departed = parse_departure(F.col("Fecha_Salida"))
    found = {c: F.col(c) for c in ("Ship_ID", "Clima", "TemperaturaMedia")} | {"departed_on": departed}
    return latest_before(
        rows, tables.ship_weather(spark, data_dir), upper_key(F.col("Barco")), upper_key(F.col("Nombre_Barco")),
        day, departed, "Ship_ID", found,
    ).select("PassengerId", "Barco", "Ship_ID", "departed_on", "Clima", "TemperaturaMedia")


def match_ships_by_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every ship name without weather, the most similar name that has some, and the rows affected."""
    ships = materialize(unmatched_ships(spark, data_dir))
    names = tables.ship_weather(spark, data_dir).select(upper_key(F.col("Nombre_Barco")).alias("text")).distinct()
    found = closest_matches(ships.select(F.col("ship").alias("text")), names, SHIP_CUTOFF)
    return ships.join(found.withColumnRenamed("value", "ship"), "ship", "left").select("ship", "suggestion", "score", "n")
