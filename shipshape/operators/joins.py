"""Joins with lookup tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipshape.functions.text import upper_key
from shipshape.session import DEFAULT_BROADCAST_ROWS, materialize


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    columns: list[str] | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left join on differently named keys compared in full Unicode upper case.

    Keys are upper-cased (``ß`` becomes ``SS``) but not trimmed, so ``'X '`` never matches
    ``'X'``. A NULL key matches nothing. Every matching lookup row yields one output row, so a
    repeated lookup key multiplies its matches; unmatched rows keep NULL lookup columns. The
    left key keeps its original text. ``columns`` picks the lookup columns to attach (all by
    default, the key included).

    The lookup is checkpointed and broadcast when its row count is within bound, which keeps
    the large side unshuffled and makes a ship holding a third of all rows cost nothing extra;
    a larger lookup is joined by shuffle on the upper-cased key.
    """
    columns = columns if columns is not None else right.columns
    side = materialize(
        right.select(
            upper_key(F.col(right_key)).alias("__lookup_key"),
            *[F.col(c) for c in columns],
        ).where(F.col("__lookup_key").isNotNull())
    )
    if side.count() <= max_broadcast_rows:
        side = F.broadcast(side)
    return (
        left.withColumn("__probe_key", upper_key(F.col(left_key)))
        .join(side, F.col("__probe_key") == F.col("__lookup_key"), "left")
        .drop("__probe_key", "__lookup_key")
    )


def attach_by_key(target: DataFrame, source: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Bring columns of ``source`` onto the rows of ``target`` that share its unique ``key``."""
    return target.join(source.select(key, *columns), key, "left")


def latest_before(
    left: DataFrame,
    right: DataFrame,
    left_key: Column,
    right_key: Column,
    left_time: Column,
    right_time: Column,
    tie: str,
    columns: dict[str, Column],
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Each ``left`` row with ``columns`` of one ``right`` row of the same key: the latest not after it.

    If all are later, it is the earliest one. Of rows at the same time, that with the smallest
    ``tie`` counts. Rows without a key or time, or without a match, get missing values; the number
    of rows never changes.

    Every right row is given the stretch of time for which it is the answer. Stretches of a key don't
    overlap, so a plain join with a range condition finds at most one. The right side is broadcast if
    its row count is within bound.
    """
    events = right.select(right_key.alias("__key"), right_time.alias("__at"), F.col(tie).alias("__tie"), F.struct(
        *[c.alias(name) for name, c in columns.items()]
    ).alias("__found")).where("__key IS NOT NULL AND __at IS NOT NULL")
    first = events.groupBy("__key", "__at").agg(F.min_by("__found", "__tie").alias("__found"))
    ordered = Window.partitionBy("__key").orderBy("__at")
    stretches = materialize(first.select(
        "__key", "__found",
        F.when(F.row_number().over(ordered) > 1, F.col("__at")).alias("__from"),
        F.lead("__at").over(ordered).alias("__until"),
    ))
    side = F.broadcast(stretches) if stretches.count() <= max_broadcast_rows else stretches
    rows = left.withColumn("__own_key", left_key).withColumn("__time", left_time)
    inside = F.expr(
        "__own_key = __key AND __time IS NOT NULL AND (__from IS NULL OR __from <= __time) "
        "AND (__until IS NULL OR __time < __until)"
    )
    return rows.join(side, inside, "left").select(*left.columns, *[F.col(f"__found.{name}").alias(name) for name in columns])
