"""Fixed timestamps and scratch workspaces for running jobs against a directory of Parquet tables."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import SparkSession

from kithnet import tables
from kithnet.session import run_concurrently
from kithnet.sources.dataset import Dataset
from kithnet.sources.events import write_edge_events
from kithnet.sources.files import export_csv
from kithnet.sources.scratch import scratch_folder
from kithnet.sources.store import Store
from kithnet.streaming.runner import Sink
from kithnet.workspace import Workspace

# The reference time for recency and decay calculations, and the timestamp assigned to later requests.
AS_OF = datetime(2025, 6, 30, 12, tzinfo=UTC)
RECEIVED_AT = datetime(2025, 7, 1, tzinfo=UTC)

RAW_TABLE_NAMES = ("users", "connections", "posts")
SERVING_TABLE_NAMES = ("serving_users", "serving_recommendations")

_STORED_TABLES = {
    "serving_users": tables.PROFILES,
    "serving_recommendations": tables.RECOMMENDATIONS,
    "engagements": tables.ENGAGEMENTS,
}


def create_scratch_workspace(
    dataset: Dataset,
    raw: Sequence[str] = (),
    stored: Sequence[str] = (),
    events: bool = False,
) -> Workspace:
    """Create a workspace with exact copies of the selected tables as raw CSV, store tables or event files."""
    workspace = Workspace.under(
        dataset.spark, scratch_folder(dataset.spark, "workspace").path
    ).create()
    copy_jobs = [
        partial(export_csv, dataset[name], workspace.raw_path(name)) for name in raw
    ]
    if stored:
        copy_jobs.append(
            partial(
                workspace.store().add,
                {_STORED_TABLES[name]: dataset[name] for name in stored},
            )
        )
    if events:
        copy_jobs.append(
            partial(
                write_edge_events, dataset["edge_events"], f"{workspace.events}/backlog"
            )
        )
    run_concurrently(dataset.spark, *copy_jobs)
    return workspace


def create_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path for a job's output."""
    return scratch_folder(spark, "output").path


def create_scratch_sink(spark: SparkSession) -> Sink:
    """Create an empty store and a new checkpoint for a stream that processes the available input and stops."""
    base_path = create_scratch_path(spark)
    return Sink(Store(spark, f"{base_path}/store"), f"{base_path}/checkpoint")
