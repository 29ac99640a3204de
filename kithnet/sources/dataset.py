"""Read the network's tables from a directory with one Parquet file or subdirectory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kithnet import schemas
from kithnet.session import disable_unsafe_optimization
from kithnet.sources.files import read_snapshot

TABLES = {
    "users": schemas.USERS,
    "connections": schemas.CONNECTIONS,
    "posts": schemas.POSTS,
    "post_interactions": schemas.POST_INTERACTIONS,
    "engagements": schemas.ENGAGEMENTS,
    "edge_events": schemas.EDGE_EVENTS,
    "serving_users": schemas.SERVING_USERS,
    "serving_recommendations": schemas.SERVING_RECOMMENDATIONS,
    "raw_lines": schemas.RAW_LINES,
    "weight_files": schemas.WEIGHT_FILES,
    "weight_trials": schemas.WEIGHT_TRIALS,
}

# Approximate input bytes per core in each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 256 << 20


def batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size limit (`maxBytesPerTrigger`) for file streams."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


@dataclass(frozen=True)
class Dataset:
    """The tables under `folder`. Use `dataset["users"]` for a batch read or `dataset.stream("users")` to stream."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        disable_unsafe_optimization(self.spark)

    def __getitem__(self, table: str) -> DataFrame:
        return read_snapshot(
            self.spark, f"{self.folder}/{table}.parquet", TABLES[table]
        )

    def stream(self, table: str) -> DataFrame:
        reader = self.spark.readStream.schema(TABLES[table]).option(
            "maxBytesPerTrigger", batch_bytes(self.spark)
        )
        # The file stream source rejects a single-file path, so use a glob that matches only that name.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")
