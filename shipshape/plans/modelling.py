"""The model job: choose target and features, encode, split, fit logit and probit, evaluate.

Preparation fits medians, modes and levels (by default on every labelled row, optionally on
the training rows only), builds one wide design table with one double column per term, and
adds the exact stratified split. That table is checkpointed: both fits, the predictions and
every metric read it, and a lost executor then recomputes from the checkpoint rather than from
the raw scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.operators.features import (
    DesignEncoder,
    FeatureSpec,
    detect_target,
    fit_design,
    long_design,
    select_features,
    stratified_split,
)
from shipshape.operators.metrics import classification_metrics as metrics_table
from shipshape.operators.metrics import confusion_matrix as confusion_table
from shipshape.operators.metrics import roc_auc as auc_of
from shipshape.operators.models import BinaryFit, fit_binary, predict
from shipshape.plans import tables
from shipshape.sources.tables import read_table
from shipshape.session import materialize, new_scratch_path
from shipshape.sources.csv import PASSENGER_TEXT_SCHEMA, parse_quality, validate_text_table

KEY = "PassengerId"
LINKS = ("logit", "probit")


@dataclass
class Prepared:
    target: str
    spec: FeatureSpec
    encoder: DesignEncoder
    design: DataFrame  # key, target, is_test and one column per term

    @property
    def train(self) -> DataFrame:
        return self.design.where(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.design.where(F.col("is_test"))


def _spread(df: DataFrame) -> DataFrame:
    """Give the design table at least one partition per core before it is checkpointed.

    The fits scan it dozens of times, so a table read from a few large files is spread once
    (round robin) rather than leaving most cores idle on every pass. A table that already has
    enough partitions, as any large scan does, is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def prepare(df: DataFrame, key: str = KEY, target: str | None = None, train_only: bool = False) -> Prepared:
    """Target, features, fitted encoding and the split design table for ``df``."""
    target = target or detect_target(df)
    spec = select_features(df, target)
    labelled = df.where(F.col(target).isNotNull()).withColumn(target, F.col(target).cast("bigint"))
    if train_only:
        flagged = materialize(stratified_split(labelled, target, key))
        encoder = fit_design(flagged.where(~F.col("is_test")), spec)
        design = materialize(_spread(encoder.transform(flagged, [key, target, "is_test"])))
    else:
        encoder = fit_design(labelled, spec)
        wide = encoder.transform(labelled, [key, target])
        design = materialize(_spread(stratified_split(wide, target, key)))
    return Prepared(target, spec, encoder, design)


def fit_models(prep: Prepared) -> dict[str, BinaryFit]:
    return {link: fit_binary(prep.train, prep.target, prep.encoder.terms, link) for link in LINKS}


def test_predictions(prep: Prepared, fits: dict[str, BinaryFit], key: str = KEY) -> DataFrame:
    """(key, model, target, probability, predicted) for every test row under each model."""
    out = None
    for link, fit in fits.items():
        scored = predict(fit, prep.test, [key, prep.target]).select(
            key, F.lit(link).alias("model"), prep.target, "probability", "predicted"
        )
        out = scored if out is None else out.unionByName(scored)
    return out


def evaluation(prep: Prepared, fits: dict[str, BinaryFit], key: str = KEY) -> DataFrame:
    """Per model: train and test sizes, test metrics, AUC and fit statistics."""
    spark = prep.design.sparkSession
    preds = materialize(test_predictions(prep, fits, key))
    metrics = {r["model"]: r for r in metrics_table(preds, prep.target, "predicted", "model").collect()}
    n_train = prep.train.count()
    rows = []
    for link, fit in fits.items():
        m = metrics.get(link)
        auc = auc_of(preds.where(F.col("model") == link), prep.target, "probability")
        stats = fit.statistics_row()
        rows.append(
            (
                link, n_train, m["n"] if m else 0,
                m["accuracy"] if m else None, m["precision"] if m else None,
                m["recall"] if m else None, m["f1"] if m else None, auc,
                stats[4], stats[6], stats[9],
            )
        )
    return spark.createDataFrame(
        rows,
        "model string, n_train bigint, n_test bigint, accuracy double, precision double, "
        "recall double, f1 double, auc double, llf double, pseudo_r2 double, converged boolean",
    )


# ---------------------------------------------------------------------------------------------
# Queries over the stored tables.
# ---------------------------------------------------------------------------------------------

_COEF_SCHEMA = (
    "term string, position int, coef double, std_err double, z double, p_value double, "
    "ci_low double, ci_high double"
)


def _prepared(spark: SparkSession, data_dir: str, train_only: bool = False) -> Prepared:
    return prepare(tables.manifest(spark, data_dir), train_only=train_only)


def detect_target_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome column among those that the stored manifest has."""
    target = detect_target(read_table(spark, data_dir, "manifest"))
    return spark.createDataFrame([("manifest", target)], "table_name string, target string")


def select_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    m = read_table(spark, data_dir, "manifest")
    spec = select_features(m, detect_target(m))
    rows = [(c, kind, i) for i, (c, kind) in enumerate(spec.ordered)]
    return spark.createDataFrame(rows, "feature string, kind string, position int")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    m = tables.manifest(spark, data_dir)
    target = detect_target(m)
    spec = select_features(m, target)
    encoder = fit_design(m.where(F.col(target).isNotNull()), FeatureSpec([], spec.categorical))
    return spark.createDataFrame(
        encoder.encoding_rows(),
        "column_name string, level string, indicator string, dropped boolean, position int",
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prepared(spark, data_dir)
    return long_design(prep.design, prep.encoder.terms, [KEY, prep.target])


def design_matrix_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prepared(spark, data_dir, train_only=True)
    return long_design(prep.design, prep.encoder.terms, [KEY, prep.target])


def stratified_split_query(spark: SparkSession, data_dir: str) -> DataFrame:
    m = tables.manifest(spark, data_dir)
    target = detect_target(m)
    labelled = m.where(F.col(target).isNotNull()).select(KEY, target)
    return stratified_split(labelled, target, KEY).select(KEY, target, "is_test")


def logit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prepared(spark, data_dir)
    fit = fit_binary(prep.train, prep.target, prep.encoder.terms, "logit")
    return spark.createDataFrame(fit.coefficient_rows(), _COEF_SCHEMA)


def probit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prepared(spark, data_dir)
    fit = fit_binary(prep.train, prep.target, prep.encoder.terms, "probit")
    return spark.createDataFrame(fit.coefficient_rows(), _COEF_SCHEMA)


def fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prepared(spark, data_dir)
    fits = fit_models(prep)
    return spark.createDataFrame(
        [f.statistics_row() for f in fits.values()],
        "model string, n_obs bigint, df_model bigint, df_resid bigint, llf double, "
        "llnull double, pseudo_r2 double, llr double, llr_pvalue double, converged boolean",
    )


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prepared(spark, data_dir)
    return materialize(test_predictions(prep, fit_models(prep)))


def predict_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predictions(spark, data_dir)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics_table(_predictions(spark, data_dir), "Survived", "predicted", "model")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_table(_predictions(spark, data_dir), "Survived", "predicted", "model")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = _predictions(spark, data_dir)
    rows = [(link, auc_of(preds.where(F.col("model") == link), "Survived", "probability")) for link in LINKS]
    return spark.createDataFrame(rows, "model string, auc double")


def load_model_input_frame(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str, str]:
    """Validate the text passenger file; write typed rows and quarantined rows as tables.

    Returns the typed rows read back from their table, and the two table paths.
    """
    typed, quarantined = validate_text_table(tables.manifest_text(spark, data_dir), PASSENGER_TEXT_SCHEMA)
    typed_path = new_scratch_path(spark, "model-input")
    quarantine_path = new_scratch_path(spark, "model-input-quarantine")
    quarantined.write.parquet(quarantine_path)
    typed.write.parquet(typed_path)
    return spark.read.parquet(typed_path), typed_path, quarantine_path


def load_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_model_input_frame(spark, data_dir)[0]


def csv_parse_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_quality(tables.manifest_text(spark, data_dir), PASSENGER_TEXT_SCHEMA)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model job end to end on the text passenger file: load, validate, prepare, fit both
    links and report test metrics per model.

    Medians, modes and levels are learned from the training rows only, so no test statistic
    leaks into the fit and every indicator has training rows behind it.
    """
    typed, _, _ = load_model_input_frame(spark, data_dir)
    prep = prepare(typed, train_only=True)
    return evaluation(prep, fit_models(prep))


def clean_then_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and evaluate both links on the cleaning job's exported rows."""
    from shipshape.plans.cleaning import add_age_band, attach_weather, clean

    run = clean(tables.manifest(spark, data_dir))
    rows = attach_weather(add_age_band(run.rows), tables.ship_weather(spark, data_dir))
    prep = prepare(rows)
    return evaluation(prep, fit_models(prep))
