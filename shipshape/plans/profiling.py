"""Profiles, summaries, chart data, derived features and tests over the passenger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.functions.text import extract_title as title_of
from shipshape.operators.aggregates import group_rate
from shipshape.operators.clean import Fences, count_duplicates, fences_frame
from shipshape.operators.impute import fit_median_fill, fit_mode_fill
from shipshape.operators.profile import (
    box_stats as box_rows,
    complete_case_rate as complete_case_table,
    describe,
    has_missing as any_missing,
    histogram as histogram_table,
    kde as kde_table,
    missing_percent as missing_table,
    quantile_table,
    table_profile as profile_table,
    value_counts as value_count_table,
)
from shipshape.operators.quantiles import approx_quantiles as approx_q
from shipshape.operators.stats import anova_oneway, chi_square_tests, pairwise_correlations
from shipshape.plans import tables
from shipshape.plans.cleaning import clean
from shipshape.plans.tables import (
    ANALYSIS_COLUMNS,
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    OUTLIER_COLUMNS,
)

# Probabilities reported by the quantile tables.
QUANTILE_PROBS = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-null count of every manifest column, with the row count."""
    return profile_table(tables.manifest(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of the six numeric columns, raw."""
    return describe(tables.manifest(spark, data_dir), NUMERIC_COLUMNS)


def describe_after_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same summary of Age and Fare on the clipped clean rows."""
    rows = clean(tables.manifest(spark, data_dir), winsorize_outliers=True).rows
    return describe(rows, OUTLIER_COLUMNS)


def quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quantiles of raw Age and Fare at fixed probabilities."""
    return quantile_table(tables.manifest(spark, data_dir), OUTLIER_COLUMNS, QUANTILE_PROBS)


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quantiles of raw Age and Fare, one pass with bounded memory."""
    return quantile_table(
        tables.manifest(spark, data_dir), OUTLIER_COLUMNS, QUANTILE_PROBS, exact=False
    )


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile fences of clean Age and Fare from sketch-based quartiles."""
    rows = clean(tables.manifest(spark, data_dir)).rows
    q = approx_q(rows, OUTLIER_COLUMNS, [0.25, 0.75])
    return fences_frame(spark, {c: Fences(q[c][0], q[c][1]) for c in OUTLIER_COLUMNS})


def approx_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and Fare gaps filled with a sketch-based median."""
    rows = tables.manifest(spark, data_dir).select("PassengerId", *OUTLIER_COLUMNS)
    q = approx_q(rows, OUTLIER_COLUMNS, [0.5])
    return rows.withColumns(
        {c: F.coalesce(F.col(c), F.lit(q[c][0]).cast("double")) for c in OUTLIER_COLUMNS}
    )


def missing_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of NULLs in each analysis column."""
    return missing_table(tables.manifest(spark, data_dir), ANALYSIS_COLUMNS)


def complete_case_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept and lost if every incomplete row were dropped."""
    return complete_case_table(tables.manifest(spark, data_dir), ANALYSIS_COLUMNS)


def has_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether any analysis cell is NULL, raw and after the median and mode fills."""
    rows = tables.manifest(spark, data_dir).select(
        *ANALYSIS_COLUMNS, *[F.col(c).alias(f"raw_{c}") for c in ANALYSIS_COLUMNS]
    )
    medians = fit_median_fill(rows, NUMERIC_COLUMNS)
    modes = fit_mode_fill(rows, CATEGORICAL_COLUMNS)
    filled = modes.transform(medians.transform(rows))
    flags = filled.agg(
        any_missing(filled, [f"raw_{c}" for c in ANALYSIS_COLUMNS]).alias("raw"),
        any_missing(filled, ANALYSIS_COLUMNS).alias("filled"),
    )
    return flags.select(
        F.inline(
            F.array(
                F.struct(F.lit("raw").alias("stage"), F.col("raw").alias("has_missing")),
                F.struct(F.lit("filled").alias("stage"), F.col("filled").alias("has_missing")),
            )
        )
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each Sex and Embarked value after the mode fill, before typo correction."""
    rows = tables.manifest(spark, data_dir).select(*CATEGORICAL_COLUMNS)
    return value_count_table(fit_mode_fill(rows, CATEGORICAL_COLUMNS).transform(rows), CATEGORICAL_COLUMNS)


def _median_filled_age(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = tables.manifest(spark, data_dir).select("Age")
    return fit_median_fill(rows, ["Age"]).transform(rows)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins of median-filled Age."""
    return histogram_table(_median_filled_age(spark, data_dir), "Age", 30)


def kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density of median-filled Age on 200 points, scaled to the histogram."""
    return kde_table(_median_filled_age(spark, data_dir), "Age", 200, 30)


def age_histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin histogram of raw Age within each passenger class."""
    return histogram_table(tables.manifest(spark, data_dir), "Age", 30, group="Pclass")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of Age and Fare on clean rows, before and after clipping."""
    run = clean(tables.manifest(spark, data_dir), winsorize_outliers=True)
    rows = [(r[0], "before", *r[1:]) for r in box_rows(run.unclipped, OUTLIER_COLUMNS)]
    rows += [(r[0], "after", *r[1:]) for r in box_rows(run.rows, OUTLIER_COLUMNS)]
    return spark.createDataFrame(
        rows,
        "column_name string, stage string, q1 double, median double, q3 double, "
        "lower_fence double, upper_fence double, whisker_low double, whisker_high double, "
        "n_outliers bigint",
    )


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier row on the analysis columns: raw, and after clipping."""
    raw = count_duplicates(tables.manifest(spark, data_dir), ANALYSIS_COLUMNS)
    clipped = count_duplicates(
        clean(tables.manifest(spark, data_dir), winsorize_outliers=True).rows, ANALYSIS_COLUMNS
    )
    return raw.select(F.lit("raw").alias("stage"), "*").unionByName(
        clipped.select(F.lit("clipped").alias("stage"), "*")
    )


def impossible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw rows hold impossible or suspicious ages and fares, per rule."""
    m = tables.manifest(spark, data_dir)
    rules = [
        ("age_negative", F.col("Age") < 0),
        ("age_zero", F.col("Age") == 0),
        ("age_over_100", F.col("Age") > 100),
        ("fare_negative", F.col("Fare") < 0),
        ("fare_zero", F.col("Fare") == 0),
        ("fare_500_plus", F.col("Fare") >= 500),
    ]
    wide = m.agg(*[F.count_if(cond).alias(name) for name, cond in rules])
    return wide.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(name).alias("rule"), F.col(name).alias("n")) for name, _ in rules]
            )
        )
    )


def family_features_frame(df: DataFrame) -> DataFrame:
    """FamilySize = SibSp + Parch + 1 and IsAlone = FamilySize is 1 (NULL with its inputs)."""
    size = F.col("SibSp") + F.col("Parch") + F.lit(1)
    return df.withColumns({"FamilySize": size.cast("bigint")}).withColumn(
        "IsAlone", F.when(F.col("FamilySize").isNotNull(), (F.col("FamilySize") == 1).cast("int"))
    )


def family_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family size and travelling-alone flag of every manifest row."""
    rows = family_features_frame(tables.manifest(spark, data_dir))
    return rows.select("PassengerId", "FamilySize", "IsAlone")


def extract_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Honorific title of every manifest row's name."""
    m = tables.manifest(spark, data_dir)
    return m.select("PassengerId", title_of(F.col("Name")).alias("Title"))


def survival_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates by honorific title (case-sensitive) over rows with a known outcome and title."""
    m = tables.manifest(spark, data_dir).withColumn("Title", title_of(F.col("Name")))
    m = m.where(F.col("Survived").isNotNull())
    return group_rate(m, ["Title"], "Survived", positives_only=True)


def survival_by_family_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates by family size over rows with a known outcome and family counts."""
    m = family_features_frame(tables.manifest(spark, data_dir)).where(
        F.col("Survived").isNotNull()
    )
    return group_rate(m, ["FamilySize"], "Survived", positives_only=True)


def correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each pair of raw numeric analysis columns."""
    rows = pairwise_correlations(tables.manifest(spark, data_dir), NUMERIC_COLUMNS)
    return spark.createDataFrame(rows, "col_a string, col_b string, n bigint, corr double")


def anova_fare_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of clean fares across passenger classes."""
    result = anova_oneway(clean(tables.manifest(spark, data_dir)).rows, "Fare", "Pclass")
    return spark.createDataFrame(
        [result], "f_stat double, df_between bigint, df_within bigint, p_value double"
    )


def chi_square_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square independence of survival from sex, class and port on clean rows."""
    rows = chi_square_tests(
        clean(tables.manifest(spark, data_dir)).rows, ["Sex", "Pclass", "Embarked"], "Survived"
    )
    return spark.createDataFrame(rows, "factor string, n bigint, chi2 double, dof bigint, p_value double")


def impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age gaps filled with the exact median age of the passenger's class.

    Age is missing far more often in third class, whose passengers are also younger, so a
    class-wise median distorts the age distribution less than one table-wide median.
    """
    from shipshape.operators.impute import impute_group_median as fill

    rows = tables.manifest(spark, data_dir).select("PassengerId", "Pclass", "Age")
    return fill(rows, "Age", "Pclass")


def age_missing_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: rows, rows without an age, and the percentage missing."""
    m = tables.manifest(spark, data_dir).where(F.col("Pclass").isNotNull())
    return (
        m.groupBy("Pclass")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("Age").isNull()).alias("n_missing"))
        .withColumn("pct_missing", F.col("n_missing") * F.lit(100.0) / F.col("n"))
    )
