"""Feature preparation: target and feature choice, one-hot encoding, design rows, split."""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipshape.operators.impute import column_modes
from shipshape.operators.quantiles import exact_median

# Preferred outcome column, model feature candidates in order, and identifier names skipped
# by the fallback feature choice (compared ignoring case).
PREFERRED_TARGET = "Survived"
FEATURE_CANDIDATES = [
    "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked", "FamilySize", "IsAlone", "Title",
]
IDENTIFIER_COLUMNS = ["passengerid", "name", "ticket", "cabin"]


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def detect_target(df: DataFrame, preferred: str = PREFERRED_TARGET) -> str:
    """The outcome column: ``preferred`` if present, else the first 0/1 column.

    A column qualifies when it is numeric or boolean and all its non-null values lie in
    {0, 1}; all-NULL and constant columns qualify. One aggregation checks every candidate.
    """
    if preferred in df.columns:
        return preferred
    candidates = [
        f.name for f in df.schema.fields
        if _is_numeric(f.dataType) or isinstance(f.dataType, T.BooleanType)
    ]
    if candidates:
        row = df.agg(
            *[
                F.coalesce(
                    F.bool_and(F.col(f"`{c}`").cast("double").isin(0.0, 1.0)), F.lit(True)
                ).alias(f"c{i}")
                for i, c in enumerate(candidates)
            ]
        ).first()
        for i, c in enumerate(candidates):
            if row[f"c{i}"]:
                return c
    raise ValueError("no binary 0/1 outcome column found")


@dataclass
class FeatureSpec:
    """Chosen features with their kind, numeric ones first."""

    numeric: list[str] = field(default_factory=list)
    categorical: list[str] = field(default_factory=list)

    @property
    def ordered(self) -> list[tuple[str, str]]:
        return [(c, "numeric") for c in self.numeric] + [(c, "categorical") for c in self.categorical]


def select_features(
    df: DataFrame,
    target: str,
    candidates: list[str] = FEATURE_CANDIDATES,
    identifiers: list[str] = IDENTIFIER_COLUMNS,
) -> FeatureSpec:
    """The candidate columns present; with fewer than three, every column but the target and
    identifiers. The target is never a feature, and all-NULL columns are skipped in the fallback.
    Numeric Spark types are numeric features; anything else (booleans too) is categorical.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    chosen = [c for c in candidates if c in types and c != target]
    if len(chosen) < 3:
        chosen = [
            c for c in df.columns if c != target and c.lower() not in identifiers
        ]
        if chosen:
            counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(chosen)]).first()
            chosen = [c for i, c in enumerate(chosen) if counts[f"c{i}"] > 0]
    spec = FeatureSpec()
    for c in chosen:
        (spec.numeric if _is_numeric(types[c]) else spec.categorical).append(c)
    return spec


def indicator_name(column: str, level: str) -> str:
    return f"{column}_{level}"


@dataclass
class DesignEncoder:
    """Fitted design: medians for numeric features, modes and sorted levels for categorical
    ones. Terms are ``const``, the numeric features, then each categorical feature's kept
    levels (all but the smallest), in level order."""

    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float | None]
    modes: dict[str, str | None]
    levels: dict[str, list[str]]

    @property
    def terms(self) -> list[str]:
        out = ["const", *self.numeric]
        for c in self.categorical:
            out += [indicator_name(c, lv) for lv in self.levels[c][1:]]
        return out

    def encoding_rows(self) -> list[tuple]:
        """(column_name, level, indicator, dropped, position) for every fitted level."""
        rows = []
        for c in self.categorical:
            for i, lv in enumerate(self.levels[c]):
                rows.append((c, lv, indicator_name(c, lv), i == 0, None if i == 0 else i - 1))
        return rows

    def term_columns(self) -> list[Column]:
        """One double column per term, named by position (see :func:`term_column`).

        Term names such as ``Sex_Male`` and ``Sex_male`` differ only in case, which Spark's
        case-insensitive resolution would confuse, so columns carry positional names.
        """
        exprs = [F.lit(1.0)]
        for c in self.numeric:
            exprs.append(F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c]).cast("double")))
        for c in self.categorical:
            filled = F.coalesce(F.col(c).cast("string"), F.lit(self.modes[c]))
            for lv in self.levels[c][1:]:
                exprs.append(F.coalesce((filled == F.lit(lv)).cast("double"), F.lit(0.0)))
        return [e.alias(term_column(i)) for i, e in enumerate(exprs)]

    def transform(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """Wide design rows: the ``keep`` columns followed by one column per term."""
        return df.select(*[F.col(k) for k in keep], *self.term_columns())


def fit_design(df: DataFrame, spec: FeatureSpec) -> DesignEncoder:
    """Fit medians, modes and level lists on ``df`` (numbers are not scaled).

    Levels are the distinct mode-filled values in code-point order, found by one grouped
    count. Each becomes a column of the design, so a column of many levels makes a wide one.
    """
    medians = exact_median(df, spec.numeric) if spec.numeric else {}
    modes = column_modes(df, spec.categorical) if spec.categorical else {}
    levels: dict[str, list[str]] = {c: [] for c in spec.categorical}
    if spec.categorical:
        pairs = F.array(
            *[
                F.struct(
                    F.lit(c).alias("name"),
                    F.coalesce(F.col(c).cast("string"), F.lit(modes[c])).alias("level"),
                )
                for c in spec.categorical
            ]
        )
        distinct = (
            df.select(F.inline(pairs)).where(F.col("level").isNotNull()).distinct()
        )
        for r in distinct.collect():
            levels[r["name"]].append(r["level"])
        for c in levels:
            levels[c].sort(key=lambda s: s.encode("utf-8"))
    return DesignEncoder(spec.numeric, spec.categorical, medians, modes, levels)


def term_column(position: int) -> str:
    """Name of the design column holding the term at ``position``."""
    return f"__term_{position}"


def long_design(wide: DataFrame, terms: list[str], keep: list[str]) -> DataFrame:
    """One row per input row and term: the ``keep`` columns, term, position and value."""
    cells = F.array(
        *[
            F.struct(
                F.lit(t).alias("term"),
                F.lit(i).cast("int").alias("position"),
                F.col(term_column(i)).alias("value"),
            )
            for i, t in enumerate(terms)
        ]
    )
    return wide.select(*keep, F.inline(cells))


# ---------------------------------------------------------------------------------------------
# Stratified split
# ---------------------------------------------------------------------------------------------

# Hex digits by which the row hash is read further when placing the quota boundaries.
SPLIT_PREFIX_DIGITS = 4
HASH_DIGITS = 32
# Rows of one bucket that a single task may rank; larger buckets are divided first.
MAX_RANKED_ROWS = 1_000_000


def class_quotas(counts: dict, test_fraction: float) -> dict:
    """Test rows per class: ceil(f·n) in total, floor shares plus largest remainders.

    Remainders are compared exactly; equal remainders go to the smaller class value first.
    """
    n = sum(counts.values())
    frac = Fraction(str(test_fraction))
    t = math.ceil(frac * n)
    if n == 0:
        return {c: 0 for c in counts}
    base = {c: (t * k) // n for c, k in counts.items()}
    rest = t - sum(base.values())
    order = sorted(counts, key=lambda c: (-((t * counts[c]) % n), c))
    for c in order[:rest]:
        base[c] += 1
    return base


def row_hash(key: Column, seed: int) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<key>'``, the same in Spark and common SQL engines."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def stratified_split(
    df: DataFrame,
    label: str,
    key: str,
    test_fraction: float = 0.2,
    seed: int = 42,
    prefix_digits: int = SPLIT_PREFIX_DIGITS,
    max_ranked_rows: int = MAX_RANKED_ROWS,
) -> DataFrame:
    """Add ``is_test``: an exact, seeded split that keeps the label classes in proportion.

    Within each class rows are ordered by :func:`row_hash` of the key (then by every other
    column, which only matters for identical copies) and the first quota rows are test rows.
    Rather than ranking a whole class in one task, rows are counted per (class, hash prefix);
    the Spark driver locates the bucket where each quota ends. While that bucket holds more than
    ``max_ranked_rows``, it is counted again by a longer prefix. Only the rows of the last bucket
    are ranked; those in earlier ones are test rows and those in later ones training rows.
    """
    tagged = df.withColumn("__h", row_hash(F.col(key), seed))
    lab = F.col(label)

    def counts(rows: DataFrame, digits: int) -> dict:
        """Per class, the rows under each hash prefix, in order of the prefix."""
        found: dict = {}
        by_prefix = rows.groupBy(label, F.substring("__h", 1, digits).alias("b")).agg(F.count(F.lit(1)).alias("n"))
        for r in by_prefix.collect():
            found.setdefault(r[label], []).append((r["b"], r["n"]))
        return {c: sorted(buckets) for c, buckets in found.items()}

    def on_edge(classes: dict) -> Column:
        inside = F.lit(False)
        for c, (b, _, _) in classes.items():
            inside = inside | ((lab == F.lit(c)) & F.col("__h").startswith(b))
        return F.coalesce(inside, F.lit(False))

    digits = prefix_digits
    found = counts(tagged, digits)
    quotas = class_quotas({c: sum(n for _, n in buckets) for c, buckets in found.items()}, test_fraction)
    # Per class with test rows: the bucket where its quota ends, the test rows in it, its rows.
    edges = {c: _quota_end(found[c], quota) for c, quota in quotas.items() if quota > 0}
    if not edges:
        return df.withColumn("is_test", F.lit(False))
    while digits < HASH_DIGITS:
        large = {c: edge for c, edge in edges.items() if edge[2] > max_ranked_rows}
        if not large:
            break
        digits = min(digits + prefix_digits, HASH_DIGITS)
        for c, buckets in counts(tagged.where(on_edge(large)), digits).items():
            edges[c] = _quota_end(buckets, edges[c][1])

    # A hash sorts below a prefix exactly when its own prefix of that length does.
    before, take = F.lit(False), F.lit(0)
    for c, (b, n_test, _) in edges.items():
        before = F.when(lab == F.lit(c), F.col("__h") < F.lit(b)).otherwise(before)
        take = F.when(lab == F.lit(c), F.lit(n_test)).otherwise(take)
    others = [c for c in df.columns if c not in (key, label)]
    order = Window.partitionBy(label).orderBy("__h", key, *others)
    edge = tagged.where(on_edge(edges)).withColumn("is_test", F.row_number().over(order) <= take)
    rest = tagged.where(~on_edge(edges)).withColumn("is_test", F.coalesce(before, F.lit(False)))
    return rest.unionByName(edge).drop("__h")


def _quota_end(buckets: list[tuple[str, int]], quota: int) -> tuple[str, int, int]:
    """The bucket in which the ``quota``-th row lies, its rows up to that one, and all its rows."""
    for prefix, n in buckets:
        if quota <= n:
            return prefix, quota, n
        quota -= n
    raise ValueError("the quota exceeds the rows")
