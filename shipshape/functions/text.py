"""String functions: case-insensitive keys, honorific titles and typo scoring."""

from __future__ import annotations

import difflib
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The UDF below and its helpers travel with each task, so executors need no copy of this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def upper_key(c: Column) -> Column:
    """Full Unicode upper case (``ß`` becomes ``SS``); NULL stays NULL; spaces are kept."""
    return F.upper(c)


def extract_title(name: Column) -> Column:
    """Honorific in a ``Surname, Title. Given`` name.

    The text after the first comma and before the first period following it, with outer spaces
    removed. NULL when there is no comma, no such period, or nothing between them.
    """
    raw = F.trim(F.regexp_extract(name, r"^[^,]*,([^.]*)\.", 1))
    return F.when(raw != "", raw)


def similarity(valid: str, value: str) -> float:
    """Ratcliff/Obershelp ratio 2M/(|valid| + |value|), case-sensitive.

    M counts the characters of the longest common block (the earliest in ``valid`` on ties, then
    the earliest in ``value``) plus, recursively, those of the parts left and right of it. No
    character is treated as junk, so long strings are scored in full.
    """
    return difflib.SequenceMatcher(None, valid, value, autojunk=False).ratio()


def closest_valid(value: str | None, valid: list[str], cutoff: float) -> str | None:
    """The valid value scoring highest and at least ``cutoff`` (ties: the greater string).

    A value with no match passes through unchanged; NULL stays NULL.
    """
    if value is None:
        return None
    best = max(
        ((s, w) for w in valid if (s := similarity(w, value)) >= cutoff),
        default=None,
    )
    return value if best is None else best[1]


def typo_corrector(valid: list[str], cutoff: float):
    """A vectorised UDF mapping each value to :func:`closest_valid`.

    Each Arrow batch scores its distinct values once, so repeated values cost one lookup.
    """
    valid = list(valid)

    @F.pandas_udf(T.StringType())
    def correct(values: pd.Series) -> pd.Series:
        memo = {v: closest_valid(v, valid, cutoff) for v in values.dropna().unique()}
        return values.map(lambda v: memo.get(v) if isinstance(v, str) else None)

    return correct
