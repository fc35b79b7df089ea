"""What the cleaning job changes, cell by cell, and the records that need no cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.operators.clean import TYPO_CUTOFF, drop_columns, drop_incomplete, fix_typos, repair_by_group_mean
from shipshape.operators.impute import fit_median_fill, fit_mode_fill, impute_iterative
from shipshape.operators.shift import distribution_distances
from shipshape.plans import tables
from shipshape.plans.cleaning import CLEAN_COLUMNS, TYPO_RULES, fit_cleaning
from shipshape.plans.tables import ANALYSIS_COLUMNS, CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from shipshape.session import materialize

IDENTIFIERS = ["PassengerId", "Name", "Ticket", "Cabin", "Barco", "loaded_at"]


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passenger records without identifiers and without gaps, values as they are."""
    return drop_incomplete(drop_columns(tables.manifest(spark, data_dir), *IDENTIFIERS))


def _change(column: str, action: Column, before: Column, after: Column) -> Column:
    """One entry of the log; ``action`` is missing where the cell didn't change."""
    text = column in CATEGORICAL_COLUMNS
    nothing = F.lit(None)
    return F.struct(
        F.lit(column).alias("column_name"),
        action.alias("action"),
        *[(nothing if text else v).cast("double").alias(f"number_{k}") for k, v in (("before", before), ("after", after))],
        *[(v if text else nothing).cast("string").alias(f"text_{k}") for k, v in (("before", before), ("after", after))],
    )


def change_log(manifest: DataFrame) -> DataFrame:
    """One row per cell that cleaning fills, corrects or repairs, and one per record that it drops.

    The raw values travel beside the cleaned ones, so no record is looked up again.
    """
    rows = manifest.select(*CLEAN_COLUMNS)
    medians, modes, mapping = fit_cleaning(rows)
    tracked = rows.withColumn("raw", F.struct(*ANALYSIS_COLUMNS))
    fixed = fix_typos(modes.transform(medians.transform(tracked)), TYPO_RULES, TYPO_CUTOFF, mapping=mapping)
    stays = F.coalesce(F.col("Age") >= 0, F.lit(False))

    changes = []
    for c in ANALYSIS_COLUMNS:
        before, after = F.col(f"raw.{c}"), F.col(c)
        changed = "corrected" if c in CATEGORICAL_COLUMNS else "repaired"
        action = F.when(before.isNull() & after.isNotNull(), "filled").when(before != after, changed)
        changes.append(_change(c, action, before, after))
    kept = repair_by_group_mean(fixed.where(stays), "Fare", "Pclass")
    log = kept.select("PassengerId", F.inline(F.filter(F.array(*changes), lambda e: e["action"].isNotNull())))
    gone = F.array(_change("Age", F.lit("dropped"), F.col("raw.Age"), F.lit(None)))
    return log.unionByName(fixed.where(~stays).select("PassengerId", F.inline(gone)))


def cleaning_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit trail of the cleaning job over all passenger records."""
    return change_log(tables.manifest(spark, data_dir))


def _moments(df: DataFrame, columns: list[str]) -> dict[str, tuple]:
    """Per column: values, mean and sample standard deviation."""
    row = df.agg(*[f(c) for c in columns for f in (F.count, F.avg, F.stddev_samp)]).first()
    return {c: tuple(row[3 * i : 3 * i + 3]) for i, c in enumerate(columns)}


def imputation_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether filling gaps by median and mode, or by regression, changes the columns' distributions."""
    raw = tables.manifest(spark, data_dir).select("PassengerId", *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS)
    simple = fit_mode_fill(raw, CATEGORICAL_COLUMNS).transform(fit_median_fill(raw, NUMERIC_COLUMNS).transform(raw))
    by_model = materialize(impute_iterative(raw.select("PassengerId", *NUMERIC_COLUMNS), NUMERIC_COLUMNS)[0])
    before = _moments(raw, NUMERIC_COLUMNS)
    known = raw.agg(*[F.count(c).alias(c) for c in CATEGORICAL_COLUMNS]).first()
    rows = []
    for method, filled, texts in (("simple", simple, CATEGORICAL_COLUMNS), ("iterative", by_model, [])):
        distances = distribution_distances(raw, filled, NUMERIC_COLUMNS, texts)
        after = _moments(filled, NUMERIC_COLUMNS)
        for c in NUMERIC_COLUMNS:
            (n, mean, std), (n_after, mean_after, std_after) = before[c], after[c]
            rows.append((method, c, n_after - n, mean, mean_after, std, std_after, distances.get(c)))
        counts = filled.agg(*[F.count(c).alias(c) for c in texts]).first() if texts else {}
        rows += [(method, c, counts[c] - known[c], None, None, None, None, distances.get(c)) for c in texts]
    return spark.createDataFrame(
        rows,
        "method string, column_name string, n_filled bigint, mean_before double, mean_after double, "
        "std_before double, std_after double, distance double",
    )
