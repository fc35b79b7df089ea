"""A survival model that is saved once and scores passengers anywhere, without the data it learned from.

The saved folder holds ``model``, one JSON line with the fills, levels and coefficients, and ``ages``,
a table of the median age of each class and sex. Scoring reads only these and the passengers.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.operators.clean import PORT_VALUES, SEX_VALUES
from shipshape.operators.features import DesignEncoder
from shipshape.operators.models import fit_binary, fitted_probability
from shipshape.plans import tables
from shipshape.plans.modelling import load_model_input_frame
from shipshape.plans.refilling import FeatureFills, fit_features, prepare_engineered
from shipshape.session import new_scratch_path


@dataclass
class SurvivalModel:
    """A fitted logit or probit on the engineered features, with all it needs to score new records."""

    fills: FeatureFills
    encoder: DesignEncoder
    link: str
    coefficients: list[float]

    def save(self, path: str) -> None:
        """Write the model into the new folder ``path``."""
        fills, encoder = self.fills, self.encoder
        parts = {
            "link": self.link,
            "terms": dict(zip(encoder.terms, self.coefficients)),
            "fills": {"modes": fills.modes, "medians": fills.medians, "any_age": fills.any_age},
            "encoder": vars(encoder),
        }
        spark = fills.ages.sparkSession
        fills.ages.write.parquet(f"{path}/ages")
        spark.createDataFrame([(json.dumps(parts),)], "value string").coalesce(1).write.text(f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SurvivalModel:
        """The model saved at ``path``."""
        parts = json.loads(spark.read.text(f"{path}/model", wholetext=True).first()[0])
        encoder = DesignEncoder(**parts["encoder"])
        fills = FeatureFills(**parts["fills"], ages=spark.read.parquet(f"{path}/ages"))
        return cls(fills, encoder, parts["link"], [parts["terms"][t] for t in encoder.terms])

    def score(self, records: DataFrame) -> DataFrame:
        """``PassengerId``, ``probability`` of survival and ``predicted`` for each record.

        Both are missing where Sex or Embarked is no known value even after typo correction. A title
        that the model doesn't know counts as none of those it knows.
        """
        rows = self.fills.transform(records)
        known = F.col("Sex").isin(SEX_VALUES) & F.col("Embarked").isin(PORT_VALUES)
        design = rows.select("PassengerId", known.alias("known"), *self.encoder.term_columns())
        probability = fitted_probability(np.array(self.coefficients), self.link)
        scored = design.select("PassengerId", F.when(F.col("known"), probability).alias("probability"))
        return scored.withColumn("predicted", (F.col("probability") >= 0.5).cast("int"))


def fit_survival_model(records: DataFrame, link: str = "logit") -> SurvivalModel:
    """Learns from the training rows of ``records`` on family size, travelling alone and title."""
    fills = fit_features(records)
    prep = prepare_engineered(fills.transform(records))
    fit = fit_binary(prep.train, prep.target, prep.encoder.terms, link)
    return SurvivalModel(fills, prep.encoder, link, [float(b) for b in fit.coef])


def score_new_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival probability of every valid row of the text passenger file, by a model of the manifest."""
    path = new_scratch_path(spark, "survival-model")
    fit_survival_model(tables.manifest(spark, data_dir)).save(path)
    passengers, _, _ = load_model_input_frame(spark, data_dir)
    return SurvivalModel.load(spark, path).score(passengers.withColumn("Barco", F.lit(None).cast("string")))
