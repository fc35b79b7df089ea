"""Cleaning that treats impossible values as missing ones, and the feature table built on it.

No row is dropped: negative and over-100 ages and negative fares are filled like any other gap.
The feature table adds what the survival model can use besides the raw columns: family size,
travelling alone, title, age band and log fare.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipshape.functions.bands import AGE_BAND_LABELS, band_ordinal
from shipshape.functions.text import closest_valid, extract_title
from shipshape.operators.aggregates import binned_rate, rate
from shipshape.operators.bootstrap import metric_intervals
from shipshape.operators.clean import TYPO_CUTOFF, fix_typos
from shipshape.operators.effects import average_effects
from shipshape.operators.features import FeatureSpec, fit_design, stratified_split
from shipshape.operators.impute import MedianFill, column_modes, group_medians, impute_group_median
from shipshape.operators.quantiles import exact_median
from shipshape.plans import tables
from shipshape.plans.cleaning import (
    CLEAN_COLUMNS,
    TYPO_RULES,
    add_age_band,
    clean,
    export_csv,
    export_rows,
    fit_cleaning,
    male_female,
    write_report,
)
from shipshape.plans.modelling import KEY, LINKS, Prepared, evaluation, fit_models, test_predictions
from shipshape.plans.validity import null_impossible
from shipshape.operators.metrics import confusion_matrix
from shipshape.session import join_small, materialize, new_scratch_path
from shipshape.sources.csv import is_missing_token, read_csv_text

DECIMAL_NUMBER = r"^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$"
# Values above these deserve a second look.
WATCHED = {"Fare": 200.0, "SibSp": 5.0, "Parch": 4.0}
ENGINEERED = FeatureSpec(["Pclass", "Age", "Fare", "FamilySize", "IsAlone"], ["Sex", "Embarked", "Title"])


def refill(manifest: DataFrame) -> DataFrame:
    """Cleaned rows with impossible values nulled before the fills; every row is kept."""
    rows = null_impossible(manifest).select(*CLEAN_COLUMNS)
    medians, modes, mapping = fit_cleaning(rows)
    return fix_typos(modes.transform(medians.transform(rows)), TYPO_RULES, TYPO_CUTOFF, mapping=mapping)


def refill_ages(df: DataFrame) -> DataFrame:
    """Missing and impossible ages replaced by the median of the row's Pclass and Sex."""
    return impute_group_median(null_impossible(df).drop("age_nulled", "fare_nulled"), "Age", "Pclass", "Sex")


@dataclass
class FeatureFills:
    """What the feature table takes from the records it was fitted on, for any other records.

    ``ages`` has the median age of each class and sex. All else is a value for each column.
    """

    modes: dict[str, str | None]
    medians: dict[str, float | None]
    any_age: float | None
    ages: DataFrame

    def transform(self, records: DataFrame) -> DataFrame:
        """One row per record, ready for analysis; only Survived, AgeGroup and Barco have gaps.

        Ages are filled by class and sex as recorded, before gaps in those two are filled. A row
        depends on no other row of ``records``.
        """
        known = _known_ages(_titled(records))
        ages = self.ages.select(F.col("Pclass").alias("__class"), F.col("Sex").alias("__sex"), F.col("median").alias("__age"))
        rows = join_small(known, ages, (F.col("Pclass") == F.col("__class")) & (F.col("Sex") == F.col("__sex")), "left")
        rows = rows.withColumn("Age", F.coalesce("Age", "__age", F.lit(self.any_age).cast("double"))).drop("__class", "__sex", "__age")
        filled = MedianFill(self.medians).transform(rows)
        filled = filled.withColumns({c: F.coalesce(F.col(c), F.lit(m).cast("string")) for c, m in self.modes.items()})
        size = F.col("SibSp") + F.col("Parch") + 1
        return add_age_band(filled).select(
            "PassengerId", "Survived", "Pclass", "Sex", "Age", "AgeGroup", "SibSp", "Parch",
            size.alias("FamilySize"), F.when(size == 1, 1).otherwise(0).alias("IsAlone"),
            "Fare", F.log1p("Fare").alias("LogFare"), "Embarked", "Title", "Barco",
        )


def _titled(records: DataFrame) -> DataFrame:
    return records.select(*CLEAN_COLUMNS, extract_title(F.col("Name")).alias("Title"))


def _known_ages(rows: DataFrame) -> DataFrame:
    """Rows with typos corrected, and impossible ages and fares missing."""
    return null_impossible(fix_typos(rows, TYPO_RULES, TYPO_CUTOFF)).drop("age_nulled", "fare_nulled")


def fit_features(records: DataFrame) -> FeatureFills:
    """Learns the fills of the feature table from ``records``."""
    rows = _titled(records)
    modes = column_modes(rows, ["Sex", "Embarked", "Title"])
    for c, valid in TYPO_RULES.items():
        modes[c] = closest_valid(modes[c], valid, TYPO_CUTOFF)
    known = _known_ages(rows)
    medians = exact_median(known, ["Pclass", "SibSp", "Parch", "Fare", "Age"])
    any_age = medians.pop("Age")
    return FeatureFills(modes, medians, any_age, materialize(group_medians(known, "Age", "Pclass", "Sex")))


def features(manifest: DataFrame) -> DataFrame:
    """The feature table of these records, with fills learned from them."""
    return fit_features(manifest).transform(manifest)


def clean_rows_nulling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned rows when impossible ages and fares are refilled, not dropped or repaired."""
    return refill(tables.manifest(spark, data_dir))


def cleaning_policy_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival, age and fare by class and sex when impossible values drop rows or are refilled."""
    manifest = tables.manifest(spark, data_dir)
    rows = clean(manifest).rows.withColumn("policy", F.lit("drop")).unionByName(
        refill(manifest).withColumn("policy", F.lit("null"))
    )
    policies = ("drop", "null")

    def under(policy: str, column: str):
        return F.when(F.col("policy") == policy, F.col(column))

    sums = male_female(rows).groupBy("Pclass", "Sex").agg(
        *[F.count_if(F.col("policy") == p).alias(f"n_{p}") for p in policies],
        *[F.sum(under(p, "Survived")).alias(f"survived_{p}") for p in policies],
        *[F.avg(under(p, c)).alias(f"mean_{c.lower()}_{p}") for c in ("Age", "Fare") for p in policies],
    )
    return sums.select(
        "Pclass", "Sex", "n_drop", "n_null",
        *[rate(F.col(f"survived_{p}"), F.col(f"n_{p}")).alias(f"pct_survived_{p}") for p in policies],
        "mean_age_drop", "mean_age_null", "mean_fare_drop", "mean_fare_null",
    )


def impute_age_by_class_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's age, with missing and impossible ones filled from its class and sex."""
    rows = tables.manifest(spark, data_dir).select("PassengerId", "Pclass", "Sex", "Age", "Fare")
    rows = rows.withColumn("was_filled", ~F.coalesce(F.col("Age").between(0, 100), F.lit(False)))
    fixed = fix_typos(rows, {"Sex": TYPO_RULES["Sex"]}, TYPO_CUTOFF)
    return refill_ages(fixed).select("PassengerId", "Pclass", "Sex", "Age", "was_filled")


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One analysis-ready row per passenger record."""
    return features(tables.manifest(spark, data_dir))


def prepare_engineered(rows: DataFrame) -> Prepared:
    """The design of the engineered model from feature table ``rows``, encoded by its training rows."""
    labelled = rows.where("Survived IS NOT NULL")
    rows = materialize(stratified_split(labelled, "Survived", KEY))
    rows = male_female(rows).where(F.col("Embarked").isin(TYPO_RULES["Embarked"]))
    encoder = fit_design(rows.where("NOT is_test"), ENGINEERED)
    design = materialize(encoder.transform(rows, [KEY, "Survived", "is_test"]))
    return Prepared("Survived", ENGINEERED, encoder, design)


def engineered_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of both links on family size, travelling alone and title beside the basics.

    Test metrics, fit statistics and the confusion matrix are written as CSV into a new folder
    under the checkpoint root.
    """
    prep = prepare_engineered(features(tables.manifest(spark, data_dir)))
    fits = fit_models(prep)
    folder = new_scratch_path(spark, "engineered-model")
    write_report(evaluation(prep, fits), f"{folder}/metrics")
    write_report(confusion_matrix(test_predictions(prep, fits), "Survived", "predicted", "model"), f"{folder}/confusion")
    return spark.createDataFrame(
        [(link, *row) for link, fit in fits.items() for row in fit.coefficient_rows()],
        "model string, term string, position int, coef double, std_err double, z double, "
        "p_value double, ci_low double, ci_high double",
    )


def auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """How certain the test metrics of both links are, and whether the two really differ.

    ``low`` and ``high`` hold 95% of the values that other test rows of the same kind would give.
    """
    prep = prepare_engineered(features(tables.manifest(spark, data_dir)))
    scores = [fit.probability().alias(link) for link, fit in fit_models(prep).items()]
    rows = materialize(prep.test.select(KEY, "Survived", *scores))
    found = metric_intervals(rows, "Survived", KEY, {link: link for link in LINKS})
    return spark.createDataFrame(
        [(model, metric, *values) for model, metrics in found.items() for metric, values in metrics.items()],
        "model string, metric string, estimate double, low double, high double",
    )


def marginal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """By how much each term of the engineered model changes the probability of survival, for both links."""
    prep = prepare_engineered(features(tables.manifest(spark, data_dir)))
    rows = [
        (link, *row) for link, fit in fit_models(prep).items()
        for row in average_effects(prep.train, fit, prep.encoder, ["IsAlone"])
    ]
    return spark.createDataFrame(rows, "model string, term string, effect double, std_err double, ci_low double, ci_high double")


def outlier_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records exceed the fixed thresholds of ``WATCHED``."""
    counts = tables.manifest(spark, data_dir).agg(
        *[F.count_if(F.col(c) > limit).alias(f"{c}_over") for c, limit in WATCHED.items()],
        *[F.count(c).alias(f"{c}_known") for c in WATCHED],
    )
    rows = [
        F.struct(
            F.lit(c).alias("column_name"), F.lit(limit).alias("threshold"), F.col(f"{c}_over").alias("n"),
            rate(F.col(f"{c}_over"), F.col(f"{c}_known")).alias("pct"),
        )
        for c, limit in WATCHED.items()
    ]
    return counts.select(F.inline(F.array(*rows)))


def age_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival by age band and class on clipped rows without duplicates, youngest band first."""
    rows = materialize(add_age_band(clean(tables.manifest(spark, data_dir), True, True).rows))
    cells = binned_rate(rows, "AgeGroup", AGE_BAND_LABELS, "Pclass", "Survived")
    # The window spans the report's cells: four for every class.
    return cells.select(F.row_number().over(Window.orderBy(band_ordinal(F.col("AgeGroup")), "Pclass")).alias("position"), "*")


def profile_text(text: DataFrame) -> DataFrame:
    """Per column of a table of texts: its type, rows, missing fields and distinct values.

    Numbers are told apart by value, other texts exactly.
    """
    cells = F.array(
        *[
            F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.col(c).alias("value"))
            for i, c in enumerate(text.columns, 1)
        ]
    )
    known = F.when(~is_missing_token(F.col("value")), F.col("value"))
    values = text.select(F.inline(cells)).groupBy("position", "column_name", known.alias("value")).agg(F.count("*").alias("n"))
    numeric = F.coalesce(F.bool_and(F.col("value").rlike(DECIMAL_NUMBER)), F.lit(True))
    return values.groupBy("position", "column_name").agg(
        F.when(numeric, "double").otherwise("string").alias("data_type"),
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_missing"),
        F.when(numeric, F.count_distinct(F.col("value").try_cast("double")))
        .otherwise(F.count("value")).alias("n_distinct"),
    )


def export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a reader of the cleaning job's CSV export finds in each of its columns."""
    path = new_scratch_path(spark, "export-profile")
    export_csv(export_rows(clean(tables.manifest(spark, data_dir)), tables.ship_weather(spark, data_dir)), path)
    return profile_text(read_csv_text(spark, path, multi_line=True))


# DuckDB statements of what some of these queries return, used by the tests.
OUTLIER_WATCH_SQL = """
SELECT 'Fare', 200.0, count(*) FILTER (Fare > 200), 100.0 * count(*) FILTER (Fare > 200) / count(Fare) FROM manifest
UNION ALL
SELECT 'SibSp', 5.0, count(*) FILTER (SibSp > 5), 100.0 * count(*) FILTER (SibSp > 5) / count(SibSp) FROM manifest
UNION ALL
SELECT 'Parch', 4.0, count(*) FILTER (Parch > 4), 100.0 * count(*) FILTER (Parch > 4) / count(Parch) FROM manifest
"""
