"""Checks of the survival model: terms without a finite estimate, a fit that bears them, added terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.functions.distributions import chi2_sf
from shipshape.functions.text import upper_key
from shipshape.operators.clean import PORT_VALUES
from shipshape.operators.features import FeatureSpec, fit_design, term_column
from shipshape.operators.models import fit_binary, gramian
from shipshape.operators.separation import find_separation, fit_firth, independent_terms
from shipshape.plans import tables
from shipshape.plans.cleaning import male_female
from shipshape.plans.modelling import LINKS, prepare
from shipshape.plans.refilling import features
from shipshape.session import join_small, materialize

BASE_TERMS = FeatureSpec(["Pclass", "Age", "SibSp", "Parch", "Fare"], ["Sex", "Embarked"])
WEATHER_TERMS = FeatureSpec(["TemperaturaMedia"], ["Clima"])


def separation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which terms of the survival regression have no finite estimate, and the counts that show why.

    ``redundant`` terms repeat earlier ones. ``infinite`` ones help to separate survivors from the
    others; a spelling of Sex whose few holders all died is the usual case.
    """
    prep = prepare(tables.manifest(spark, data_dir))
    found = find_separation(prep.train, prep.target, prep.encoder.terms)
    rows = [
        (term, i, status, n, survivors)
        for i, (term, status, n, survivors) in enumerate(zip(prep.encoder.terms, found.status, found.n, found.positives))
    ]
    return spark.createDataFrame(rows, "term string, position int, status string, n bigint, survivors bigint")


def penalised_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logit of survival with Firth's penalty: finite estimates even for spellings without survivors."""
    prep = prepare(tables.manifest(spark, data_dir))
    fit = fit_firth(prep.train, prep.target, prep.encoder.terms)
    return spark.createDataFrame(
        fit.coefficient_rows(),
        "term string, position int, coef double, std_err double, z double, p_value double, ci_low double, ci_high double",
    )


def compare_nested(design: DataFrame, label: str, base: list[str], added: list[str]) -> DataFrame:
    """Likelihood-ratio test of ``added`` terms under both links; the columns follow in that order.

    Terms that repeat earlier ones are left out of the fits and of ``dof``.
    """
    terms = [*base, *added]
    columns = [term_column(i) for i in range(len(terms))]
    kept = independent_terms(gramian(design.select(*columns)))
    chosen = design.select(label, *[F.col(columns[i]).alias(term_column(k)) for k, i in enumerate(kept)])
    n_base = sum(i < len(base) for i in kept)
    names = [terms[i] for i in kept]
    dof = len(kept) - n_base
    rows = []
    for link in LINKS:
        small = fit_binary(chosen, label, names[:n_base], link)
        large = fit_binary(chosen, label, names, link) if dof else small
        # A larger model is never worse; rounding may say so.
        llr = max(2.0 * (large.llf - small.llf), 0.0)
        rows.append((link, small.n_obs, small.llf, large.llf, llr, dof, chi2_sf(llr, dof) if dof else None))
    return design.sparkSession.createDataFrame(
        rows,
        "model string, n_obs bigint, llf_base double, llf_weather double, llr double, dof bigint, p_value double",
    )


def weather_value_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether departure weather and temperature add to the survival model.

    Ships with several departures are left out, as their passengers' weather isn't known.
    """
    weather = tables.ship_weather(spark, data_dir).groupBy(upper_key(F.col("Nombre_Barco")).alias("ship")).agg(
        F.count("*").alias("departures"), F.first("Clima").alias("Clima"), F.first("TemperaturaMedia").alias("TemperaturaMedia")
    )
    known = weather.where("departures = 1 AND TemperaturaMedia IS NOT NULL").drop("departures")
    rows = features(tables.manifest(spark, data_dir)).where("Survived IS NOT NULL").withColumn("ship", upper_key(F.col("Barco")))
    rows = materialize(join_small(male_female(rows).where(F.col("Embarked").isin(PORT_VALUES)), known, "ship", "inner"))
    base, added = fit_design(rows, BASE_TERMS), fit_design(rows, WEATHER_TERMS)
    # The constant of the second design is that of the first.
    extra = added.term_columns()[1:]
    first = len(base.terms)
    design = rows.select("Survived", *base.term_columns(), *[c.alias(term_column(first + i)) for i, c in enumerate(extra)])
    return compare_nested(materialize(design), "Survived", base.terms, added.terms[1:])
