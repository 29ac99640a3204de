"""Input and output locations for the jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kithnet import schemas
from kithnet.sources.files import has_multiline_records, read_csv_table, read_snapshot
from kithnet.sources.filesystem import Location
from kithnet.sources.store import Store
from kithnet.sources.weight_files import load_weights, save_weights
from kithnet.weights import CONTROL, TREATMENT, ArmWeights

RAW_TABLES = {
    "users": schemas.USERS,
    "connections": schemas.CONNECTIONS,
    "posts": schemas.POSTS,
}

USER_METRICS = "user_metrics"
RANKS = "pagerank_scores"
RECOMMENDATIONS = "recommendations"
CACHE = "cache"
PUBLISHED_TABLES = {
    USER_METRICS: schemas.USER_METRICS,
    RANKS: schemas.RANKS,
    RECOMMENDATIONS: schemas.RECOMMENDATIONS,
    CACHE: schemas.CACHE_ENTRIES,
}

FOLDERS = {
    "raw": "users, connections and posts as CSV",
    "events": "new connections as JSON",
    "config": "each arm's ranking weights",
    "output": "published results",
    "serving": "the serving store",
    "checkpoints": "the progress of the streams",
}


@dataclass(frozen=True)
class Workspace:
    """The Spark session and directories for a deployment on any Hadoop-compatible file system.

    `multiline` sets whether raw text fields may contain line breaks. If None, a parallel scan detects this.
    """

    spark: SparkSession
    raw: str
    events: str
    config: str
    output: str
    serving: str
    checkpoints: str
    multiline: bool | None = None

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        multiline: bool | None = None,
        **overrides: str | None,
    ) -> "Workspace":
        """Return a workspace with its directories under `root`. Keyword arguments override individual paths."""
        return cls(
            spark,
            **{name: overrides.get(name) or f"{root}/{name}" for name in FOLDERS},
            multiline=multiline,
        )

    def create(self) -> "Workspace":
        """Create the events directory and write the default treatment weights if none exist."""
        Location(self.spark, self.events).make_folder()
        if not Location(self.spark, self.weights_path(TREATMENT)).exists():
            save_weights(
                self.spark, ArmWeights().treatment, self.weights_path(TREATMENT)
            )
        return self

    def raw_path(self, table: str) -> str:
        return f"{self.raw}/{table}.csv"

    def additions_path(self, table: str) -> str:
        """Return the directory for CSV rows appended to a raw table, which may itself be a single file."""
        return f"{self.raw}/{table}_additions"

    def output_path(self, name: str) -> str:
        return f"{self.output}/{name}"

    def weights_path(self, arm: str) -> str:
        return f"{self.config}/{arm}_weights.json"

    def checkpoint(self, stream: str) -> str:
        return f"{self.checkpoints}/{stream}"

    def read_raw(self, table: str) -> DataFrame:
        """Read a raw table. Files are split across tasks unless they contain multiline records."""
        schema = RAW_TABLES[table]
        additions = Location(self.spark, self.additions_path(table))
        paths = [
            self.raw_path(table),
            *([additions.path] if additions.exists() else []),
        ]
        multiline = (
            any(field.dataType == schemas.TEXT for field in schema) and self.multiline
        )
        if multiline is None:
            multiline = has_multiline_records(self.spark, paths)
        return read_csv_table(self.spark, paths, schema, multiline)

    def read_published(self, table: str) -> DataFrame:
        return read_snapshot(
            self.spark, self.output_path(table), PUBLISHED_TABLES[table]
        )

    def weights(self) -> ArmWeights:
        return load_weights(
            self.spark, self.weights_path(CONTROL), self.weights_path(TREATMENT)
        )

    def store(self) -> Store:
        return Store(self.spark, self.serving)
