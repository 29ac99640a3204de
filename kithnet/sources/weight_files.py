"""Read and write the JSON files that hold each experiment arm's ranking weights."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from kithnet.sources.filesystem import Location
from kithnet.weights import ArmWeights, Weights


def _reject_json_constant(name: str) -> float:
    raise ValueError(f"{name} is not a JSON number")


def read_weights(spark: SparkSession, path: str) -> Weights:
    """Read weights from a JSON file, overriding the default for each key that has a numeric value.

    A missing file returns the defaults. A malformed one raises ValueError rather than silently changing the ranking.
    """
    file = Location(spark, path)
    if not file.exists():
        return Weights()
    try:
        overrides = json.loads(
            file.read_text(), parse_int=float, parse_constant=_reject_json_constant
        )
    except ValueError as error:
        raise ValueError(f"{path} is not valid JSON: {error}") from error
    if not isinstance(overrides, dict):
        raise ValueError(f"{path} must hold one JSON object")
    return Weights(
        **{
            name: overrides[name]
            for name in Weights._fields
            if isinstance(overrides.get(name), float)
        }
    )


def load_weights(
    spark: SparkSession, control_path: str, treatment_path: str
) -> ArmWeights:
    """Load the control and treatment weights from their respective files."""
    return ArmWeights(
        read_weights(spark, control_path), read_weights(spark, treatment_path)
    )


def save_weights(spark: SparkSession, weights: Weights, path: str) -> None:
    """Replace a weights file atomically, since a running stream may read it at any time."""
    Location(spark, path).replace_text(json.dumps(weights._asdict(), indent=4) + "\n")


def weights_table(spark: SparkSession, weights: ArmWeights) -> DataFrame:
    """Return the weights as a DataFrame with one row per `experiment_variant`."""
    rows = (
        struct(lit(arm), *(lit(float(w)) for w in values))
        for arm, values in weights._asdict().items()
    )
    return (
        spark.range(1)
        .select(inline(array(*rows)))
        .toDF("experiment_variant", *Weights._fields)
    )
