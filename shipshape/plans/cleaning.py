"""The passenger cleaning job and the reports built on its rows.

Order of the cleaning steps (each a pass or a projection over the previous result):

1. Fill NULLs in the six numeric columns with their exact median over all rows (impossible
   values included) and in Sex and Embarked with their mode; the numeric columns become double.
2. Correct Sex and Embarked typos against their valid values.
3. Drop rows with a negative age.
4. Replace negative fares by the mean valid fare of the same class.

Optionally the rows are then clipped to their interquartile fences (``winsorize``) and reduced
to one row per distinct tuple of the analysis columns (``deduplicate``). Statistics are scalars
or small tables joined by broadcast, so the passenger table is never shuffled before the
deduplication, and every step after the scan is pipelined in one stage.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.functions.bands import AGE_BAND_LABELS, bin_column
from shipshape.operators.aggregates import binned_rate, group_rate, group_stats, rate
from shipshape.operators.clean import (
    PORT_VALUES,
    SEX_VALUES,
    TYPO_CUTOFF,
    Fences,
    drop_duplicates,
    fences_frame,
    fix_typos,
    group_mean_of_valid,
    iqr_fences,
    repair_by_group_mean,
    typo_mapping,
    winsorize,
)
from shipshape.operators.clean import typo_mapping_from_counts
from shipshape.operators.impute import (
    MedianFill,
    ModeFill,
    fit_median_fill,
    fit_mode_fill,
    impute_iterative,
    modes_from_counts,
)
from shipshape.operators.quantiles import histogram_quantiles
from shipshape.operators.joins import lookup_join
from shipshape.operators.profile import complete_case_rate, missing_percent
from shipshape.plans import tables
from shipshape.plans.tables import (
    ANALYSIS_COLUMNS,
    CATEGORICAL_COLUMNS,
    EXPORT_COLUMNS,
    NUMERIC_COLUMNS,
    OUTLIER_COLUMNS,
)
from shipshape.session import materialize, new_scratch_path, persist
from shipshape.sources.csv import csv_sink

TYPO_RULES = {"Sex": SEX_VALUES, "Embarked": PORT_VALUES}
CLEAN_COLUMNS = ["PassengerId", *ANALYSIS_COLUMNS, "Barco"]


@dataclass
class CleaningRun:
    """The cleaned rows and the statistics fitted on the way, for reporting."""

    rows: DataFrame
    medians: dict = field(default_factory=dict)
    modes: dict = field(default_factory=dict)
    fences: dict[str, Fences] = field(default_factory=dict)
    unclipped: DataFrame | None = None


def value_counts_of(rows: DataFrame) -> DataFrame:
    """(name, x, s, n): rows per distinct value of each numeric (x) and categorical (s) column.

    One scan with map-side combining feeds the medians, the modes and the typo mapping.
    """
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("name"),
                F.col(c).cast("double").alias("x"),
                F.lit(None).cast("string").alias("s"),
            )
            for c in NUMERIC_COLUMNS
        ],
        *[
            F.struct(
                F.lit(c).alias("name"),
                F.lit(None).cast("double").alias("x"),
                F.col(c).cast("string").alias("s"),
            )
            for c in CATEGORICAL_COLUMNS
        ],
    )
    return rows.select(F.inline(pairs)).groupBy("name", "x", "s").agg(F.count(F.lit(1)).alias("n"))


def fit_cleaning(rows: DataFrame) -> tuple[MedianFill, ModeFill, DataFrame]:
    """Medians, modes and the checkpointed typo mapping, all from one count table."""
    counts = persist(value_counts_of(rows))
    try:
        numbers = counts.where(F.col("x").isNotNull() & ~F.isnan("x")).select(
            "name", F.col("x").alias("value"), "n"
        )
        labels = counts.where(F.col("s").isNotNull()).select("name", F.col("s").alias("value"), "n")
        medians = histogram_quantiles(numbers, NUMERIC_COLUMNS, [0.5])
        modes = modes_from_counts(labels, CATEGORICAL_COLUMNS)
        mapping = materialize(
            typo_mapping_from_counts(
                labels.select(F.col("name").alias("column_name"), F.col("value").alias("raw_value"), "n"),
                TYPO_RULES,
                TYPO_CUTOFF,
            )
        )
    finally:
        counts.unpersist()
    return MedianFill({c: v[0] for c, v in medians.items()}), ModeFill(modes), mapping


def filled_rows(manifest: DataFrame) -> tuple[DataFrame, dict, dict]:
    """Step 1: median and mode fills fitted on every input row."""
    rows = manifest.select(*CLEAN_COLUMNS)
    medians, modes, _ = fit_cleaning(rows)
    return modes.transform(medians.transform(rows)), medians.medians, modes.modes


def rows_before_repair(manifest: DataFrame) -> tuple[DataFrame, dict, dict]:
    """Steps 1-3: filled, typo-corrected rows with negative ages dropped."""
    rows = manifest.select(*CLEAN_COLUMNS)
    medians, modes, mapping = fit_cleaning(rows)
    filled = modes.transform(medians.transform(rows))
    fixed = fix_typos(filled, TYPO_RULES, TYPO_CUTOFF, mapping=mapping)
    return fixed.where(F.col("Age") >= 0), medians.medians, modes.modes


def clean(manifest: DataFrame, winsorize_outliers: bool = False, deduplicate: bool = False) -> CleaningRun:
    """Run the cleaning steps; see the module docstring for their order."""
    kept, medians, modes = rows_before_repair(manifest)
    rows = repair_by_group_mean(kept, "Fare", "Pclass")
    run = CleaningRun(rows, medians, modes, unclipped=rows)
    if winsorize_outliers or deduplicate:
        run.fences = iqr_fences(rows, OUTLIER_COLUMNS)
        rows = winsorize(rows, run.fences)
    if deduplicate:
        rows = drop_duplicates(rows, ANALYSIS_COLUMNS, "PassengerId")
    run.rows = rows
    return run


def add_age_band(df: DataFrame) -> DataFrame:
    """AgeGroup from the right-closed bands (0,12], (12,18], (18,35], (35,60]; else NULL."""
    return df.withColumn("AgeGroup", bin_column(F.col("Age")))


def attach_weather(df: DataFrame, weather: DataFrame, columns=("Clima", "TemperaturaMedia")) -> DataFrame:
    """Ship weather by case-insensitive, untrimmed ship name; one row per matching departure."""
    return lookup_join(df, weather, "Barco", "Nombre_Barco", list(columns))


def export_rows(run: CleaningRun, weather: DataFrame) -> DataFrame:
    """The twelve exported columns: banded, weather-joined clean rows."""
    return attach_weather(add_age_band(run.rows), weather).select(*EXPORT_COLUMNS)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write the export as UTF-8 CSV with a header and return it read back from the files.

    NULL is written as an empty field and the empty string as ``""``; reading back with a
    null marker that never occurs keeps the two apart. Texts may hold line breaks.
    """
    csv_sink(df, path)
    spark = df.sparkSession
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", "\u0001")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def male_female(df: DataFrame) -> DataFrame:
    """Rows whose Sex is exactly ``male`` or ``female``."""
    return df.where(F.col("Sex").isin("male", "female"))


def survival_table(df: DataFrame) -> DataFrame:
    """Passengers, survivors and survival percentage by class and sex."""
    return group_rate(
        male_female(df), ["Pclass", "Sex"], "Survived",
        "Total_pasajeros", "Sobrevivientes", "pct_supervivencia",
    )


# ---------------------------------------------------------------------------------------------
# Queries over the stored tables. Each takes a session and the folder holding the tables.
# ---------------------------------------------------------------------------------------------


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned passenger rows: filled, typo-corrected, no negative ages, fares repaired."""
    return clean(tables.manifest(spark, data_dir)).rows


def winsorize_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with Age and Fare clipped to their interquartile fences."""
    return clean(tables.manifest(spark, data_dir), winsorize_outliers=True).rows


def drop_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped clean rows, one per distinct analysis tuple (smallest PassengerId kept)."""
    return clean(tables.manifest(spark, data_dir), True, True).rows


def clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job end to end, exported unclipped with copies kept.

    Writes the missing-value report of the raw rows (``missing``, ``complete_cases``) before
    filling, then the twelve columns as CSV (``rows``), all in one fresh folder under the
    checkpoint root, and returns the rows read back from the export.
    """
    manifest = tables.manifest(spark, data_dir)
    weather = tables.ship_weather(spark, data_dir)
    folder = new_scratch_path(spark, "clean-export")
    write_report(missing_percent(manifest, ANALYSIS_COLUMNS), f"{folder}/missing")
    write_report(complete_case_rate(manifest, ANALYSIS_COLUMNS), f"{folder}/complete_cases")
    out = export_rows(clean(manifest), weather)
    return export_csv(out, f"{folder}/rows")


def clean_export_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job with clipping and deduplication before banding, joining and export.

    Writes the duplicate count before dropping (``duplicates``), the fences (``fences``) and
    the post-clip summary (``clipped_summary``) next to the exported rows (``rows``).
    """
    from shipshape.operators.clean import count_duplicates
    from shipshape.operators.profile import describe

    manifest = tables.manifest(spark, data_dir)
    weather = tables.ship_weather(spark, data_dir)
    folder = new_scratch_path(spark, "clean-export-strict")
    run = clean(manifest, winsorize_outliers=True)
    write_report(count_duplicates(run.rows, ANALYSIS_COLUMNS), f"{folder}/duplicates")
    write_report(fences_frame(spark, run.fences), f"{folder}/fences")
    write_report(describe(run.rows, OUTLIER_COLUMNS), f"{folder}/clipped_summary")
    run.rows = drop_duplicates(run.rows, ANALYSIS_COLUMNS, "PassengerId")
    out = export_rows(run, weather)
    return export_csv(out, f"{folder}/rows")


def write_report(report: DataFrame, path: str) -> None:
    """Write a small report table (one row per column or statistic) as one CSV file."""
    csv_sink(report.coalesce(1), path)


def survival_by_class_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers, survivors and survival percentage by class and sex after cleaning.

    Clipping changes only Age and Fare, so the report reads the unclipped clean rows and skips
    the fence computation; the result is the same as on clipped rows.
    """
    return survival_table(clean(tables.manifest(spark, data_dir)).rows)


def survival_by_class_sex_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same report on clipped, deduplicated rows."""
    return survival_table(clean(tables.manifest(spark, data_dir), True, True).rows)


def survival_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates by age band and class, with every band × class cell, empty ones included."""
    rows = add_age_band(clean(tables.manifest(spark, data_dir)).rows)
    return binned_rate(rows, "AgeGroup", AGE_BAND_LABELS, "Pclass", "Survived")


def survival_by_band_class_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates by age band, class and sex for men and women with a band."""
    rows = male_female(add_age_band(clean(tables.manifest(spark, data_dir)).rows))
    return group_rate(rows, ["AgeGroup", "Pclass", "Sex"], "Survived", "n", "survivors")


def age_stats_by_sex_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, minimum and maximum of clipped age by sex and class."""
    rows = male_female(clean(tables.manifest(spark, data_dir), winsorize_outliers=True).rows)
    return group_stats(rows, ["Sex", "Pclass"], "Age", ["mean", "min", "max"])


def fare_stats_by_sex_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of clipped fare by sex and class."""
    rows = male_female(clean(tables.manifest(spark, data_dir), winsorize_outliers=True).rows)
    return group_stats(rows, ["Sex", "Pclass"], "Fare", ["mean", "std"])


def survival_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates by port of embarkation on clean rows; uncorrectable spellings stay separate."""
    rows = clean(tables.manifest(spark, data_dir)).rows
    return group_rate(rows, ["Embarked"], "Survived")


def survival_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates by departure weather over the exported rows (one per matching departure)."""
    out = export_rows(clean(tables.manifest(spark, data_dir)), tables.ship_weather(spark, data_dir))
    return group_rate(out, ["Clima"], "Survived")


def repair_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: the mean valid fare used for repairs and how many fares it replaced."""
    kept, _, _ = rows_before_repair(tables.manifest(spark, data_dir))
    return group_mean_of_valid(kept, "Fare", "Pclass").select(
        "Pclass",
        F.col("mean_valid").alias("mean_valid_fare"),
        F.when(F.col("mean_valid").isNotNull(), F.col("n_invalid"))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("n_repaired"),
    )


def iqr_fences_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile fences of age and fare on the clean rows."""
    rows = clean(tables.manifest(spark, data_dir)).rows
    return fences_frame(spark, iqr_fences(rows, OUTLIER_COLUMNS))


def fix_typos_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex and Embarked of every manifest row after typo correction."""
    rows = tables.manifest(spark, data_dir).select("PassengerId", "Sex", "Embarked")
    return fix_typos(rows, TYPO_RULES, TYPO_CUTOFF)


def typo_correction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw Sex and Embarked value, its correction and how many rows carry it."""
    rows = tables.manifest(spark, data_dir)
    return typo_mapping(rows, TYPO_RULES, TYPO_CUTOFF).select(
        "column_name",
        "raw_value",
        "corrected_value",
        "n",
        (F.col("raw_value") != F.col("corrected_value")).alias("changed"),
    )


def impute_median_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six numeric columns with NULLs replaced by their exact median."""
    rows = tables.manifest(spark, data_dir).select("PassengerId", *NUMERIC_COLUMNS)
    return fit_median_fill(rows, NUMERIC_COLUMNS).transform(rows)


def impute_mode_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex and Embarked with NULLs replaced by their most frequent value."""
    rows = tables.manifest(spark, data_dir).select("PassengerId", *CATEGORICAL_COLUMNS)
    return fit_mode_fill(rows, CATEGORICAL_COLUMNS).transform(rows)


def impute_iterative_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six numeric columns with gaps filled by iterative Bayesian ridge regression."""
    rows = tables.manifest(spark, data_dir).select("PassengerId", *NUMERIC_COLUMNS)
    filled, _ = impute_iterative(rows, NUMERIC_COLUMNS)
    return filled.select("PassengerId", *NUMERIC_COLUMNS)


def compare_imputations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each numeric column under the median fill and under the iterative fill."""
    rows = tables.manifest(spark, data_dir).select("PassengerId", *NUMERIC_COLUMNS)
    by_median = fit_median_fill(rows, NUMERIC_COLUMNS).transform(rows)
    by_model, report = impute_iterative(rows, NUMERIC_COLUMNS)
    a = by_median.agg(*[F.avg(c).alias(c) for c in NUMERIC_COLUMNS]).first()
    b = by_model.agg(*[F.avg(c).alias(c) for c in NUMERIC_COLUMNS]).first()
    data = [(c, a[c], b[c], b[c] - a[c] if a[c] is not None and b[c] is not None else None)
            for c in NUMERIC_COLUMNS]
    return spark.createDataFrame(
        data, "column_name string, mean_median_fill double, mean_iterative_fill double, difference double"
    )


def weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manifest row with the weather of its ship, matched case-insensitively."""
    rows = tables.manifest(spark, data_dir).select("PassengerId", "Barco")
    return attach_weather(
        rows, tables.ship_weather(spark, data_dir), ("Nombre_Barco", "Clima", "TemperaturaMedia")
    )


def merged_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five rows of the weather join, by PassengerId then the weather columns."""
    return (
        weather_join(spark, data_dir)
        .orderBy(
            F.asc_nulls_first("PassengerId"),
            F.asc_nulls_first("Nombre_Barco"),
            F.asc_nulls_first("Clima"),
            F.asc_nulls_first("TemperaturaMedia"),
        )
        .limit(5)
    )


def survival_by_ship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates by ship, with ship names compared in upper case and not trimmed."""
    rows = tables.manifest(spark, data_dir).where(
        F.col("Survived").isNotNull() & F.col("Barco").isNotNull()
    )
    rows = rows.withColumn("ship", F.upper("Barco"))
    return group_rate(rows, ["ship"], "Survived", positives_only=True)


def unmatched_ships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest ship names that find no weather row, with how many rows each affects."""
    ships = (
        tables.manifest(spark, data_dir)
        .where(F.col("Barco").isNotNull())
        .groupBy(F.upper("Barco").alias("ship"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    keys = tables.ship_weather(spark, data_dir).select(F.upper("Nombre_Barco").alias("ship"))
    return ships.join(keys, "ship", "left_anti")


def weather_lookup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upper-cased weather key: departures, stray outer spaces and passenger rows matched."""
    keys = (
        tables.ship_weather(spark, data_dir)
        .groupBy(F.upper("Nombre_Barco").alias("key"))
        .agg(F.count(F.lit(1)).alias("n_departures"))
        .withColumn(
            "has_outer_space", F.col("key").startswith(" ") | F.col("key").endswith(" ")
        )
    )
    ships = (
        tables.manifest(spark, data_dir)
        .where(F.col("Barco").isNotNull())
        .groupBy(F.upper("Barco").alias("key"))
        .agg(F.count(F.lit(1)).alias("n_passenger_rows"))
    )
    return keys.join(ships, "key", "left").select(
        "key",
        "n_departures",
        "has_outer_space",
        F.coalesce(F.col("n_passenger_rows"), F.lit(0)).cast("bigint").alias("n_passenger_rows"),
    )

