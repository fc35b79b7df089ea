"""Joining texts that are alike without comparing all pairs."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.functions.text import similarity
from shipshape.session import materialize


def _tokens(text: Column) -> Column:
    """The text's characters, each with how often it occurred before, so that none repeats."""
    characters = F.regexp_extract_all(text, F.lit("(?s)(.)"), F.lit(1))
    return F.transform(
        characters, lambda c, i: F.concat(c, F.size(F.filter(F.slice(characters, 1, i), lambda b: b == c)).cast("string"))
    )


def scorer():
    """A vectorised UDF of the Ratcliff/Obershelp score of (valid value, value) pairs."""

    @F.pandas_udf("double")
    def score(valid: pd.Series, value: pd.Series) -> pd.Series:
        return pd.Series([similarity(w, v) for w, v in zip(valid, value)], dtype="float64")

    return score


def closest_matches(values: DataFrame, valid: DataFrame, cutoff: float) -> DataFrame:
    """``value``, ``suggestion`` and ``score``: the most similar ``valid`` text of each ``value``.

    Both tables have one column ``text`` of different texts. The score is 2M/(|w| + |v|), with M
    characters matched by Ratcliff/Obershelp. Values whose best score is below ``cutoff`` are left
    out, and equal scores go to the greater valid text.

    M is never more than the characters that two texts have in common, counted with repeats. So
    texts that reach the cutoff share so many characters that, with every text's characters ordered
    from rare to frequent, they already share one among the first few. Only pairs that do are joined,
    and scored if their lengths and common characters still allow the cutoff.
    """
    both = materialize(
        values.select(F.lit(False).alias("is_valid"), "text").unionByName(valid.select(F.lit(True).alias("is_valid"), "text"))
        .where(F.col("text").isNotNull()).withColumn("tokens", _tokens(F.col("text")))
    )
    frequency = both.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n"))
    # Of two texts the other may be as short as cutoff / (2 - cutoff) of this one, and must then lie in it whole.
    size = F.size("tokens")
    first = size - F.ceil(size * F.lit(cutoff / (2 - cutoff)) - 1e-9) + 1
    ranked = both.select("is_valid", "text", "tokens", F.explode("tokens").alias("token")).join(frequency, "token")
    order = F.array_sort(F.collect_list(F.struct("n", "token")))
    prefixes = ranked.groupBy("is_valid", "text").agg(F.first("tokens").alias("tokens"), order.alias("ordered"))
    prefixes = prefixes.select("is_valid", "text", "tokens", F.explode(F.slice("ordered", F.lit(1), first.cast("int"))).alias("token"))

    left = prefixes.where("NOT is_valid").select("token", F.col("text").alias("value"), F.col("tokens").alias("own"))
    right = prefixes.where("is_valid").select("token", F.col("text").alias("suggestion"), F.col("tokens").alias("other"))
    total = F.size("own") + F.size("other")
    possible = (2 * F.least(F.size("own"), F.size("other")) >= total * F.lit(cutoff - 1e-9))
    pairs = left.join(right, "token").where(possible).dropDuplicates(["value", "suggestion"])
    pairs = pairs.where(2 * F.size(F.array_intersect("own", "other")) >= total * F.lit(cutoff - 1e-9))
    scored = pairs.select("value", "suggestion", scorer()(F.col("suggestion"), F.col("value")).alias("score"))
    best = scored.where(F.col("score") >= cutoff).groupBy("value").agg(F.max(F.struct("score", "suggestion")).alias("best"))
    return best.select("value", "best.suggestion", "best.score")
