"""Logistic regression that is fitted with MLlib, stored as JSON and applied as a plain column expression."""

import json
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, exp, lit

from kithnet.sources.filesystem import Location

# A small L2 penalty keeps the coefficients finite when a feature perfectly separates the classes.
RIDGE = 1e-4


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with an intercept and one coefficient per named feature."""

    intercept: float
    coefficients: dict[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Mapping[str, Column],
        label_col: str,
        non_negative: bool = False,
    ) -> "LogisticModel":
        """Fit a model to a boolean label. Fall back to the smoothed base rate if only one class is present."""
        total, positives = df.agg(count("*"), count_if(label_col)).first()
        if positives in (0, total):
            return cls(
                math.log((positives + 1) / (total - positives + 1)),
                dict.fromkeys(features, 0.0),
            )
        vector = array_to_vector(
            array(*(feature.cast("double") for feature in features.values()))
        )
        estimator = LogisticRegression(regParam=RIDGE, maxIter=30, tol=1e-5)
        if non_negative:
            estimator.setLowerBoundsOnCoefficients(
                Matrices.dense(1, len(features), [0.0] * len(features))
            )
        model = estimator.fit(
            df.select(
                vector.alias("features"), col(label_col).cast("double").alias("label")
            )
        )
        return cls(
            model.intercept,
            dict(zip(features, model.coefficients.toArray().tolist(), strict=True)),
        )

    def probability(self, features: Mapping[str, Column]) -> Column:
        terms = (
            features[name].cast("double") * weight
            for name, weight in self.coefficients.items()
        )
        return (1 / (1 + exp(-sum(terms, lit(self.intercept))))).alias("probability")

    def save(self, spark: SparkSession, path: str) -> None:
        Location(spark, path).replace_text(json.dumps(asdict(self), indent=4) + "\n")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        return cls(**json.loads(Location(spark, path).read_text()))
